-- needs: _item_measures
SELECT item, lines AS tx_count, CAST((CASE WHEN ((units)::HUGEINT * 100) = 0 THEN NULL ELSE sign(((shelf)::HUGEINT * 100)::HUGEINT) * sign(((units)::HUGEINT * 100)::HUGEINT) * ((2 * abs(((shelf)::HUGEINT * 100)::HUGEINT) + abs(((units)::HUGEINT * 100)::HUGEINT)) // (2 * abs(((units)::HUGEINT * 100)::HUGEINT))) END) AS DOUBLE) / 100 AS avg_unit_price, CAST(rev AS DOUBLE) / 100 AS total_revenue,
  CAST((CASE WHEN ((SELECT sum(rev) FROM _item_measures)) = 0 THEN NULL ELSE sign(((rev)::HUGEINT * 10000)::HUGEINT) * sign(((SELECT sum(rev) FROM _item_measures))::HUGEINT) * ((2 * abs(((rev)::HUGEINT * 10000)::HUGEINT) + abs(((SELECT sum(rev) FROM _item_measures))::HUGEINT)) // (2 * abs(((SELECT sum(rev) FROM _item_measures))::HUGEINT))) END) AS DOUBLE) / 100 AS revenue_ratio, CAST((CASE WHEN (days) = 0 THEN NULL ELSE sign(((units)::HUGEINT * 100)::HUGEINT) * sign((days)::HUGEINT) * ((2 * abs(((units)::HUGEINT * 100)::HUGEINT) + abs((days)::HUGEINT)) // (2 * abs((days)::HUGEINT))) END) AS DOUBLE) / 100 AS daily_velocity,
  rev, cost
FROM _item_measures
