-- needs: fact_transactions, dim_customers, dim_flights, dim_products
SELECT concat_ws(',', CASE WHEN grouping(sale_month) = 0 THEN 'sale_month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
    CASE WHEN grouping(nationality) = 0 THEN 'nationality' END, CASE WHEN grouping(airline) = 0 THEN 'airline' END) AS grouped_by,
  sale_month, category, nationality, airline, count(DISTINCT tx_id) AS baskets, count(DISTINCT customer_id) AS buyers,
  CAST(sum(CAST(coalesce(net_amount, 0) AS DECIMAL(18,2))) AS DOUBLE) AS revenue, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS units,
  CAST(sum(CAST(coalesce(disc_amount, 0) AS DECIMAL(18,2))) AS DOUBLE) AS discount
FROM (
  SELECT f.tx_id, f.customer_id, CAST(date_trunc('month', f.sale_date) AS DATE) AS sale_month, p.category, c.nationality, d.airline,
    f.net_amount, f.qty, f.disc_amount
  FROM fact_transactions f LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_products p USING (product_sku)
  LEFT JOIN (SELECT * FROM dim_flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY departure_timestamp DESC NULLS LAST) = 1) d USING (flight_id)
)
GROUP BY CUBE (sale_month, category, nationality, airline)
HAVING count(*) > 0
