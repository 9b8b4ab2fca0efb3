SELECT flight_id,
  upper(trim(flight_no)) AS flight_no,
  CASE WHEN regexp_matches(upper(trim(flight_no)), '^[A-Z0-9]{2}') THEN substr(upper(trim(flight_no)), 1, 2) END AS airline_code,
  TRY_CAST(NULLIF(regexp_extract(upper(trim(flight_no)), '[0-9]+$'), '') AS INTEGER) AS flight_num,
  COALESCE(CASE WHEN airline IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(airline)), ''), lambda c, i: CASE WHEN i = 1 OR regexp_matches(string_split(lower(trim(airline)), '')[i - 1], '[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]') THEN upper(c) ELSE c END), '') END, 'UNKNOWN') AS airline,
  COALESCE(CASE WHEN destination IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(destination)), ''), lambda c, i: CASE WHEN i = 1 OR regexp_matches(string_split(lower(trim(destination)), '')[i - 1], '[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]') THEN upper(c) ELSE c END), '') END, 'UNKNOWN') AS destination,
  departure_timestamp,
  COALESCE(upper(trim(flight_status)), 'UNKNOWN') AS flight_status
FROM (SELECT *, (CASE WHEN regexp_full_match(departure_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(departure_time, '%Y-%m-%d %H:%M:%S') END) AS departure_timestamp FROM raw_flights WHERE flight_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY flight_id, departure_timestamp ORDER BY flight_no ASC NULLS LAST,
  airline ASC NULLS LAST, destination ASC NULLS LAST, flight_status ASC NULLS LAST) = 1
