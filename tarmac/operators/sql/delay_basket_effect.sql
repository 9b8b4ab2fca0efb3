-- needs: fact_transactions, dim_flights
SELECT flight_status, baskets, CAST(rev AS DOUBLE) / 100 AS revenue, CAST((CASE WHEN ((baskets)::HUGEINT * 100) = 0 THEN NULL ELSE sign(((rev)::HUGEINT * 100)::HUGEINT) * sign(((baskets)::HUGEINT * 100)::HUGEINT) * ((2 * abs(((rev)::HUGEINT * 100)::HUGEINT) + abs(((baskets)::HUGEINT * 100)::HUGEINT)) // (2 * abs(((baskets)::HUGEINT * 100)::HUGEINT))) END) AS DOUBLE) / 100 AS avg_basket_value,
  CAST((CASE WHEN (baskets) = 0 THEN NULL ELSE sign(((lines)::HUGEINT * 100)::HUGEINT) * sign((baskets)::HUGEINT) * ((2 * abs(((lines)::HUGEINT * 100)::HUGEINT) + abs((baskets)::HUGEINT)) // (2 * abs((baskets)::HUGEINT))) END) AS DOUBLE) / 100 AS avg_lines_per_basket, CAST((CASE WHEN (baskets) = 0 THEN NULL ELSE sign(((units)::HUGEINT * 100)::HUGEINT) * sign((baskets)::HUGEINT) * ((2 * abs(((units)::HUGEINT * 100)::HUGEINT) + abs((baskets)::HUGEINT)) // (2 * abs((baskets)::HUGEINT))) END) AS DOUBLE) / 100 AS avg_units_per_basket
FROM (SELECT fl.flight_status, count(DISTINCT f.tx_id) AS baskets, sum(CAST(ROUND((f.net_amount) * 100) AS BIGINT)) AS rev, count(*) AS lines, sum(f.qty) AS units
      FROM fact_transactions f LEFT JOIN dim_flights fl USING (flight_id) GROUP BY fl.flight_status)
