SELECT landing_date, count(*) AS landed_lines, count(*) FILTER (WHERE lat IS NULL) AS unparsed_time_lines,
  count(*) FILTER (WHERE lat > 48 * 3600000000) AS late_lines,
  CAST(floor(max(lat) / 86400000000) AS INTEGER) AS max_lateness_days,
  CAST((CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(((count(*) FILTER (WHERE lat > 48 * 3600000000))::HUGEINT * 10000)::HUGEINT) * sign((count(*))::HUGEINT) * ((2 * abs(((count(*) FILTER (WHERE lat > 48 * 3600000000))::HUGEINT * 10000)::HUGEINT) + abs((count(*))::HUGEINT)) // (2 * abs((count(*))::HUGEINT))) END) AS DOUBLE) / 100 AS late_share
FROM (SELECT CAST(landed_at AS DATE) AS landing_date, date_diff('microsecond', (CASE WHEN regexp_full_match(tx_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tx_time, '%Y-%m-%d %H:%M:%S') END), landed_at) AS lat FROM raw_transactions)
GROUP BY landing_date
