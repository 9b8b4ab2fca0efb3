SELECT CAST((CASE WHEN regexp_full_match(t.tx_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t.tx_time, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS tx_date, COALESCE(min(e.event_name), 'Normal') AS period_type,
  sum(CAST(ROUND((t.net_amount) * 100) AS BIGINT)) AS s
FROM raw_transactions t LEFT JOIN raw_events e ON t.event_id = e.event_id
GROUP BY 1
