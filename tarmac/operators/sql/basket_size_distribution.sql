-- needs: fact_transactions, dim_flights
WITH b AS (
  SELECT f.tx_id, fl.flight_status, count(*) AS basket_lines, sum(CAST(ROUND((f.net_amount) * 100) AS BIGINT)) AS rev
  FROM fact_transactions f LEFT JOIN (SELECT DISTINCT flight_id, flight_status FROM dim_flights) fl USING (flight_id) GROUP BY ALL
), g AS (
  SELECT flight_status, basket_lines, count(*) AS baskets, sum(rev) AS rev FROM b GROUP BY ALL
)
SELECT flight_status, basket_lines, baskets, CAST(rev AS DOUBLE) / 100 AS revenue,
  CAST((CASE WHEN (sum(baskets) OVER (PARTITION BY flight_status)) = 0 THEN NULL ELSE sign(((baskets)::HUGEINT * 10000)::HUGEINT) * sign((sum(baskets) OVER (PARTITION BY flight_status))::HUGEINT) * ((2 * abs(((baskets)::HUGEINT * 10000)::HUGEINT) + abs((sum(baskets) OVER (PARTITION BY flight_status))::HUGEINT)) // (2 * abs((sum(baskets) OVER (PARTITION BY flight_status))::HUGEINT))) END) AS DOUBLE) / 100 AS basket_share_pct
FROM g
