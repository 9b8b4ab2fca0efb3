-- needs: fact_transactions, dim_customers, dim_flights, dim_products
SELECT f.tx_id, f.line_no, f.product_sku, f.net_amount, c.nationality, fl.airline, p.category
FROM fact_transactions f LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_flights fl USING (flight_id)
LEFT JOIN dim_products p USING (product_sku)
