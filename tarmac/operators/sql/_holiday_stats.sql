SELECT COALESCE(e.event_name, 'Normal') AS period_type, c.nationality, c.age_group, p.category, p.item,
  sum(CAST(ROUND((t.net_amount) * 100) AS BIGINT)) AS s, CAST(sum(t.qty) AS BIGINT) AS total_qty, count(*) AS tx_count
FROM raw_transactions t JOIN raw_customers c ON t.customer_id = c.customer_id
JOIN raw_products p ON t.product_sku = p.product_sku LEFT JOIN raw_events e ON t.event_id = e.event_id
GROUP BY ALL
