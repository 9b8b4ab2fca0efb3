-- needs: fact_transactions, dim_products
WITH g AS (
  SELECT p.category, CAST(sum(f.qty) AS BIGINT) AS total_units, count(DISTINCT f.tx_id) AS baskets, sum(CAST(ROUND((f.net_amount) * 100) AS BIGINT)) AS rev,
    sum(f.qty * CAST(ROUND((p.cost_price) * 100) AS BIGINT)) AS cost
  FROM fact_transactions f LEFT JOIN dim_products p USING (product_sku) GROUP BY p.category
)
SELECT category, total_units, baskets, CAST(rev AS DOUBLE) / 100 AS revenue, CAST(cost AS DOUBLE) / 100 AS cost, CAST(rev - cost AS DOUBLE) / 100 AS profit,
  CAST((CASE WHEN (rev) = 0 THEN NULL ELSE sign(((rev - cost)::HUGEINT * 10000)::HUGEINT) * sign((rev)::HUGEINT) * ((2 * abs(((rev - cost)::HUGEINT * 10000)::HUGEINT) + abs((rev)::HUGEINT)) // (2 * abs((rev)::HUGEINT))) END) AS DOUBLE) / 100 AS margin_pct,
  CAST(dense_rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank,
  CAST(dense_rank() OVER (ORDER BY rev - cost DESC NULLS LAST) AS INTEGER) AS profit_rank
FROM g
