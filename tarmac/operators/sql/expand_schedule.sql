SELECT r.flight_no, r.destination, r.airline, CAST(g.d AS DATE) AS departure_date,
  make_timestamp(year(g.d), month(g.d), day(g.d), r.dep_hour, r.dep_minute, 0) AS scheduled_departure
FROM routes r, generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)
WHERE list_contains(r.weekdays, isodow(g.d) - 1)
