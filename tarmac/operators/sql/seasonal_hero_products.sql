-- needs: fact_transactions, dim_customers, dim_products, dim_events
WITH sales AS (
  SELECT c.nationality, c.age_group, f.event_id, p.item, sum(CAST(ROUND(f.net_amount * 100) AS BIGINT)) AS rev
  FROM fact_transactions f JOIN dim_products p USING (product_sku) LEFT JOIN dim_customers c USING (customer_id)
  WHERE p.item IS NOT NULL
  GROUP BY ALL
), shares AS (
  SELECT s.*, CASE WHEN t.total > 0 THEN (20000 * rev + t.total) // (2 * t.total) ELSE 0 END AS share
  FROM sales s JOIN (SELECT nationality, age_group, event_id, sum(rev) AS total FROM sales GROUP BY ALL) t
    ON s.nationality IS NOT DISTINCT FROM t.nationality AND s.age_group IS NOT DISTINCT FROM t.age_group AND s.event_id = t.event_id
), gains AS (
  SELECT s.*, COALESCE(n.share, 0) AS normal, s.share - COALESCE(n.share, 0) AS gain
  FROM shares s LEFT JOIN shares n ON n.event_id = 'NORMAL' AND s.item = n.item AND s.nationality IS NOT DISTINCT FROM n.nationality AND s.age_group IS NOT DISTINCT FROM n.age_group
  WHERE s.event_id <> 'NORMAL'
)
SELECT nationality, age_group, event_id, event_name, CAST(row_number() OVER (PARTITION BY nationality, age_group, event_id ORDER BY gain DESC, item) AS INTEGER) AS hero_rank,
  item, rev / 100.0::DOUBLE AS season_revenue, share / 100.0::DOUBLE AS season_share, normal / 100.0::DOUBLE AS normal_share, gain / 100.0::DOUBLE AS share_gain
FROM gains JOIN dim_events USING (event_id)
WHERE gain > 0
QUALIFY hero_rank <= 3
