-- needs: dim_customers, dim_products, dim_flights, dim_events, fact_transactions
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products' AS table_name, count(*) AS row_count FROM dim_products
UNION ALL SELECT 'dim_flights' AS table_name, count(*) AS row_count FROM dim_flights
UNION ALL SELECT 'dim_events' AS table_name, count(*) AS row_count FROM dim_events
UNION ALL SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM fact_transactions
