-- needs: fact_transactions, dim_customers, dim_products
WITH l AS (
  SELECT f.tx_id, f.customer_id, f.net_amount, c.is_boarding_pass_scanned AS flag, p.category
  FROM fact_transactions f LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_products p USING (product_sku)
), g AS (
  SELECT flag, count(DISTINCT customer_id) AS buyers, count(DISTINCT tx_id) AS baskets, sum(CAST(ROUND((net_amount) * 100) AS BIGINT)) AS rev FROM l GROUP BY flag
), cat AS (
  SELECT flag, category, sum(CAST(ROUND((net_amount) * 100) AS BIGINT)) AS r FROM l WHERE category IS NOT NULL GROUP BY ALL
), top AS (
  SELECT flag, category FROM cat QUALIFY row_number() OVER (PARTITION BY flag ORDER BY r DESC NULLS LAST, category) = 1
)
SELECT g.flag AS is_boarding_pass_scanned, buyers, baskets, CAST(rev AS DOUBLE) / 100 AS revenue, CAST((CASE WHEN ((baskets)::HUGEINT * 100) = 0 THEN NULL ELSE sign(((rev)::HUGEINT * 100)::HUGEINT) * sign(((baskets)::HUGEINT * 100)::HUGEINT) * ((2 * abs(((rev)::HUGEINT * 100)::HUGEINT) + abs(((baskets)::HUGEINT * 100)::HUGEINT)) // (2 * abs(((baskets)::HUGEINT * 100)::HUGEINT))) END) AS DOUBLE) / 100 AS avg_basket_value,
  CAST((CASE WHEN (buyers) = 0 THEN NULL ELSE sign(((baskets)::HUGEINT * 100)::HUGEINT) * sign((buyers)::HUGEINT) * ((2 * abs(((baskets)::HUGEINT * 100)::HUGEINT) + abs((buyers)::HUGEINT)) // (2 * abs((buyers)::HUGEINT))) END) AS DOUBLE) / 100 AS baskets_per_buyer, top.category AS top_category
FROM g LEFT JOIN top ON g.flag IS NOT DISTINCT FROM top.flag
