-- needs: fact_transactions, dim_customers
WITH b AS (
  SELECT f.customer_id, count(DISTINCT f.flight_id) AS visits, sum(CAST(ROUND((f.net_amount) * 100) AS BIGINT)) AS rev,
    min(f.sale_date) AS first_day, max(f.sale_date) AS last_day
  FROM fact_transactions f WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id
), n AS (
  SELECT c.nationality, b.* FROM b LEFT JOIN dim_customers c USING (customer_id)
), g AS (
  SELECT nationality, count(*) AS buyers, count(*) FILTER (WHERE visits >= 2) AS repeat_buyers, sum(rev) AS rev,
    COALESCE(sum(rev) FILTER (WHERE visits >= 2), 0) AS rrev,
    sum(date_diff('day', first_day, last_day)) FILTER (WHERE visits >= 2) AS span,
    count(date_diff('day', first_day, last_day)) FILTER (WHERE visits >= 2) AS span_n
  FROM n GROUP BY nationality
)
SELECT nationality, buyers, repeat_buyers, CAST((CASE WHEN (buyers) = 0 THEN NULL ELSE sign(((repeat_buyers)::HUGEINT * 10000)::HUGEINT) * sign((buyers)::HUGEINT) * ((2 * abs(((repeat_buyers)::HUGEINT * 10000)::HUGEINT) + abs((buyers)::HUGEINT)) // (2 * abs((buyers)::HUGEINT))) END) AS DOUBLE) / 100 AS repeat_share_pct,
  CAST((CASE WHEN (rev) = 0 THEN NULL ELSE sign(((rrev)::HUGEINT * 10000)::HUGEINT) * sign((rev)::HUGEINT) * ((2 * abs(((rrev)::HUGEINT * 10000)::HUGEINT) + abs((rev)::HUGEINT)) // (2 * abs((rev)::HUGEINT))) END) AS DOUBLE) / 100 AS repeat_revenue_share_pct, CAST((CASE WHEN (span_n) = 0 THEN NULL ELSE sign(((span)::HUGEINT * 100)::HUGEINT) * sign((span_n)::HUGEINT) * ((2 * abs(((span)::HUGEINT * 100)::HUGEINT) + abs((span_n)::HUGEINT)) // (2 * abs((span_n)::HUGEINT))) END) AS DOUBLE) / 100 AS avg_visit_span_days
FROM g
