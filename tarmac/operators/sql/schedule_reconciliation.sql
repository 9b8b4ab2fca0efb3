-- needs: expand_schedule, dim_flights
WITH s AS (SELECT DISTINCT upper(trim(flight_no)) AS flight_no, departure_date FROM expand_schedule),
r AS (
  SELECT upper(trim(flight_no)) AS flight_no, CAST(departure_timestamp AS DATE) AS departure_date, count(*) AS n,
    count(*) FILTER (WHERE flight_status IN ('CANCELLED', 'CANCELED')) AS c
  FROM dim_flights WHERE departure_timestamp IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(s.flight_no, r.flight_no) AS flight_no, COALESCE(s.departure_date, r.departure_date) AS departure_date,
  s.departure_date IS NOT NULL AS scheduled, COALESCE(r.n, 0) AS recorded_departures, COALESCE(r.c, 0) AS cancelled_departures,
  CASE WHEN s.departure_date IS NOT NULL AND r.n IS NOT NULL THEN 'MATCHED' WHEN r.n IS NOT NULL THEN 'UNSCHEDULED' ELSE 'MISSING' END AS status
FROM s FULL JOIN r ON s.flight_no = r.flight_no AND s.departure_date = r.departure_date
