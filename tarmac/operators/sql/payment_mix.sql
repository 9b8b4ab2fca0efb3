-- needs: fact_transactions, dim_customers
WITH l AS (
  SELECT f.tx_id, f.payment_method, f.digital_wallet_provider, f.net_amount, c.nationality
  FROM fact_transactions f LEFT JOIN dim_customers c USING (customer_id)
), g AS (
  SELECT nationality, payment_method, digital_wallet_provider, count(DISTINCT tx_id) AS baskets, sum(CAST(ROUND((net_amount) * 100) AS BIGINT)) AS rev
  FROM l GROUP BY ALL
), n AS (
  SELECT nationality, count(DISTINCT tx_id) AS nb, sum(CAST(ROUND((net_amount) * 100) AS BIGINT)) AS nr FROM l GROUP BY nationality
)
SELECT g.nationality, payment_method, digital_wallet_provider, baskets, CAST(rev AS DOUBLE) / 100 AS revenue,
  CAST((CASE WHEN (nb) = 0 THEN NULL ELSE sign(((baskets)::HUGEINT * 10000)::HUGEINT) * sign((nb)::HUGEINT) * ((2 * abs(((baskets)::HUGEINT * 10000)::HUGEINT) + abs((nb)::HUGEINT)) // (2 * abs((nb)::HUGEINT))) END) AS DOUBLE) / 100 AS basket_share_pct, CAST((CASE WHEN (nr) = 0 THEN NULL ELSE sign(((rev)::HUGEINT * 10000)::HUGEINT) * sign((nr)::HUGEINT) * ((2 * abs(((rev)::HUGEINT * 10000)::HUGEINT) + abs((nr)::HUGEINT)) // (2 * abs((nr)::HUGEINT))) END) AS DOUBLE) / 100 AS revenue_share_pct
FROM g LEFT JOIN n ON g.nationality IS NOT DISTINCT FROM n.nationality
