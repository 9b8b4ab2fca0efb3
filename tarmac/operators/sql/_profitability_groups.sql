-- needs: fact_transactions, dim_products, dim_customers, dim_flights
SELECT p.product_sku, p.category, p.item, p.product_variant, c.nationality, fl.airline, p.selling_price, p.cost_price, p.profit_margin, sum(f.qty) AS total_units_sold, sum(CAST(ROUND((f.net_amount) * 100) AS BIGINT)) AS rev,
  sum(f.qty * CAST(ROUND((p.cost_price) * 100) AS BIGINT)) AS cost, count(DISTINCT f.tx_id) AS total_transactions
FROM fact_transactions f LEFT JOIN dim_products p ON f.product_sku = p.product_sku
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id LEFT JOIN dim_flights fl ON f.flight_id = fl.flight_id
GROUP BY ALL
