-- needs: dim_flights
SELECT flight_id, departure_timestamp,
  printf('F-%06d', row_number() OVER (ORDER BY departure_timestamp ASC NULLS LAST, flight_id ASC NULLS LAST)) AS surrogate_id
FROM dim_flights
