-- needs: fact_transactions, dim_products
WITH g AS (
  SELECT p.category, sum(CAST(ROUND((f.net_amount) * 100) AS BIGINT)) FILTER (WHERE f.event_id <> 'NORMAL') AS ev,
    sum(CAST(ROUND((f.net_amount) * 100) AS BIGINT)) FILTER (WHERE f.event_id = 'NORMAL') AS nm
  FROM fact_transactions f LEFT JOIN dim_products p USING (product_sku) GROUP BY p.category
), h AS (SELECT *, (CASE WHEN ((SELECT sum(ev) FROM g)) = 0 THEN NULL ELSE sign(((ev)::HUGEINT * 10000)::HUGEINT) * sign(((SELECT sum(ev) FROM g))::HUGEINT) * ((2 * abs(((ev)::HUGEINT * 10000)::HUGEINT) + abs(((SELECT sum(ev) FROM g))::HUGEINT)) // (2 * abs(((SELECT sum(ev) FROM g))::HUGEINT))) END) AS es, (CASE WHEN ((SELECT sum(nm) FROM g)) = 0 THEN NULL ELSE sign(((nm)::HUGEINT * 10000)::HUGEINT) * sign(((SELECT sum(nm) FROM g))::HUGEINT) * ((2 * abs(((nm)::HUGEINT * 10000)::HUGEINT) + abs(((SELECT sum(nm) FROM g))::HUGEINT)) // (2 * abs(((SELECT sum(nm) FROM g))::HUGEINT))) END) AS ns FROM g)
SELECT category, CAST(ev AS DOUBLE) / 100 AS event_revenue, CAST(nm AS DOUBLE) / 100 AS normal_revenue, CAST(es AS DOUBLE) / 100 AS event_share,
  CAST(ns AS DOUBLE) / 100 AS normal_share, CAST((CASE WHEN (ns) = 0 THEN NULL ELSE sign(((es)::HUGEINT * 100)::HUGEINT) * sign((ns)::HUGEINT) * ((2 * abs(((es)::HUGEINT * 100)::HUGEINT) + abs((ns)::HUGEINT)) // (2 * abs((ns)::HUGEINT))) END) AS DOUBLE) / 100 AS share_lift
FROM h
