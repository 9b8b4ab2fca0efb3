-- needs: dim_products
SELECT p.product_sku, p.category, p.selling_price, r.cost_ratio,
  CAST(ROUND(CAST(p.selling_price AS DECIMAL(18,2)) * r.cost_ratio, 2) AS DECIMAL(18,2)) AS derived_cost_price
FROM dim_products p LEFT JOIN cost_ratios r ON p.category = r.category
