-- needs: fact_transactions, dim_customers, dim_products
WITH g AS (
  SELECT c.nationality, p.category, sum(CAST(ROUND((f.net_amount) * 100) AS BIGINT)) AS rev
  FROM fact_transactions f LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_products p USING (product_sku) GROUP BY ALL
), h AS (
  SELECT *, (CASE WHEN (sum(rev) OVER (PARTITION BY nationality)) = 0 THEN NULL ELSE sign(((rev)::HUGEINT * 10000)::HUGEINT) * sign((sum(rev) OVER (PARTITION BY nationality))::HUGEINT) * ((2 * abs(((rev)::HUGEINT * 10000)::HUGEINT) + abs((sum(rev) OVER (PARTITION BY nationality))::HUGEINT)) // (2 * abs((sum(rev) OVER (PARTITION BY nationality))::HUGEINT))) END) AS sh,
    (CASE WHEN ((SELECT sum(rev) FROM g)) = 0 THEN NULL ELSE sign(((sum(rev) OVER (PARTITION BY category))::HUGEINT * 10000)::HUGEINT) * sign(((SELECT sum(rev) FROM g))::HUGEINT) * ((2 * abs(((sum(rev) OVER (PARTITION BY category))::HUGEINT * 10000)::HUGEINT) + abs(((SELECT sum(rev) FROM g))::HUGEINT)) // (2 * abs(((SELECT sum(rev) FROM g))::HUGEINT))) END) AS ov
  FROM g
)
SELECT nationality, category, CAST(rev AS DOUBLE) / 100 AS revenue, CAST(sh AS DOUBLE) / 100 AS share_pct, CAST(ov AS DOUBLE) / 100 AS overall_share_pct,
  CAST((CASE WHEN (ov) = 0 THEN NULL ELSE sign(((sh)::HUGEINT * 10000)::HUGEINT) * sign((ov)::HUGEINT) * ((2 * abs(((sh)::HUGEINT * 10000)::HUGEINT) + abs((ov)::HUGEINT)) // (2 * abs((ov)::HUGEINT))) END) AS DOUBLE) / 100 AS preference_index
FROM h
