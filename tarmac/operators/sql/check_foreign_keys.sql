-- needs: dim_customers, dim_products, dim_flights, dim_events, fact_transactions
SELECT *, orphan_rows = 0 AS passed FROM (
  SELECT 'customer_id' AS fk_column, 'dim_customers' AS ref_table, count(*) AS checked_rows, count(*) FILTER (WHERE d.k IS NULL) AS orphan_rows,
    count(DISTINCT f.v) FILTER (WHERE d.k IS NULL) AS orphan_values
  FROM (SELECT customer_id AS v FROM fact_transactions WHERE customer_id IS NOT NULL ) f
  LEFT JOIN (SELECT DISTINCT customer_id AS k FROM dim_customers) d ON f.v = d.k
  UNION ALL SELECT 'flight_id' AS fk_column, 'dim_flights' AS ref_table, count(*) AS checked_rows, count(*) FILTER (WHERE d.k IS NULL) AS orphan_rows,
    count(DISTINCT f.v) FILTER (WHERE d.k IS NULL) AS orphan_values
  FROM (SELECT flight_id AS v FROM fact_transactions WHERE flight_id IS NOT NULL ) f
  LEFT JOIN (SELECT DISTINCT flight_id AS k FROM dim_flights) d ON f.v = d.k
  UNION ALL SELECT 'event_id' AS fk_column, 'dim_events' AS ref_table, count(*) AS checked_rows, count(*) FILTER (WHERE d.k IS NULL) AS orphan_rows,
    count(DISTINCT f.v) FILTER (WHERE d.k IS NULL) AS orphan_values
  FROM (SELECT event_id AS v FROM fact_transactions WHERE event_id IS NOT NULL AND event_id <> 'NORMAL') f
  LEFT JOIN (SELECT DISTINCT event_id AS k FROM dim_events) d ON f.v = d.k
  UNION ALL SELECT 'product_sku' AS fk_column, 'dim_products' AS ref_table, count(*) AS checked_rows, count(*) FILTER (WHERE d.k IS NULL) AS orphan_rows,
    count(DISTINCT f.v) FILTER (WHERE d.k IS NULL) AS orphan_values
  FROM (SELECT product_sku AS v FROM fact_transactions WHERE product_sku IS NOT NULL ) f
  LEFT JOIN (SELECT DISTINCT product_sku AS k FROM dim_products) d ON f.v = d.k
)
