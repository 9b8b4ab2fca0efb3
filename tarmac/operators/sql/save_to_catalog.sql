SELECT 'raw_transactions' AS table_name, count(*) AS row_count, 13 AS column_count FROM raw_transactions
UNION ALL SELECT 'raw_customers' AS table_name, count(*) AS row_count, 3 AS column_count FROM raw_customers
UNION ALL SELECT 'raw_products' AS table_name, count(*) AS row_count, 6 AS column_count FROM raw_products
UNION ALL SELECT 'raw_flights' AS table_name, count(*) AS row_count, 6 AS column_count FROM raw_flights
UNION ALL SELECT 'raw_events' AS table_name, count(*) AS row_count, 4 AS column_count FROM raw_events
