SELECT table_name, reason, count(*) AS rejected_rows FROM (
  SELECT 'raw_customers' AS table_name, CASE WHEN customer_id IS NULL THEN 'NULL_KEY' END AS reason FROM raw_customers
  UNION ALL SELECT 'raw_products', CASE WHEN product_sku IS NULL THEN 'NULL_KEY' WHEN selling_price IS NULL OR selling_price <= 0 THEN 'BAD_PRICE' END FROM raw_products
  UNION ALL SELECT 'raw_flights', CASE WHEN flight_id IS NULL THEN 'NULL_KEY' END FROM raw_flights
  UNION ALL SELECT 'raw_events', CASE WHEN event_id IS NULL THEN 'NULL_KEY'
      WHEN (CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(start_date AS DATE) END) IS NULL OR (CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(end_date AS DATE) END) IS NULL OR (CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(end_date AS DATE) END) < (CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(start_date AS DATE) END) THEN 'BAD_RANGE' END FROM raw_events
  UNION ALL SELECT 'raw_transactions', CASE WHEN tx_id IS NULL THEN 'NULL_KEY' WHEN net_amount IS NULL OR net_amount < 0 THEN 'BAD_AMOUNT' END FROM raw_transactions
) WHERE reason IS NOT NULL GROUP BY ALL
