-- needs: dim_customers, dim_products, dim_flights, dim_events, fact_transactions
WITH per AS (
  SELECT 'dim_customers' AS table_name, customer_id IS NULL AS is_null, count(*) AS n FROM dim_customers GROUP BY customer_id
  UNION ALL SELECT 'dim_products', product_sku IS NULL, count(*) FROM dim_products GROUP BY product_sku
  UNION ALL SELECT 'dim_flights', flight_id IS NULL, count(*) FROM dim_flights GROUP BY flight_id
  UNION ALL SELECT 'dim_events', event_id IS NULL, count(*) FROM dim_events GROUP BY event_id
  UNION ALL SELECT 'fact_transactions', tx_id IS NULL OR line_no IS NULL, count(*) FROM fact_transactions GROUP BY tx_id, line_no
), s AS (
  SELECT table_name, CAST(sum(n) AS BIGINT) AS total_rows, CAST(COALESCE(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_keys,
    count(*) FILTER (WHERE NOT is_null AND n > 1) AS duplicate_keys,
    CAST(COALESCE(sum(n) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS duplicate_rows
  FROM per GROUP BY table_name
)
SELECT *, null_keys = 0 AND duplicate_keys = 0 AS passed FROM s
