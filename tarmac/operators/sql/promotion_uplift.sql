-- needs: fact_transactions, dim_products
WITH l AS (
  SELECT f.promo_id, f.qty, f.net_amount, f.disc_amount, p.category, p.item, p.product_variant
  FROM fact_transactions f LEFT JOIN dim_products p USING (product_sku)
), c AS (
  SELECT r.promo_id AS rule_id, l.* FROM promos r JOIN l ON r.category = l.category
    AND (r.item IS NULL OR r.item = l.item) AND (r.variant IS NULL OR r.variant = l.product_variant)
), g AS (
  SELECT rule_id, count(*) FILTER (WHERE promo_id = rule_id) AS pl, count(*) FILTER (WHERE promo_id = 'NO_PROMO') AS ol,
    sum(qty) FILTER (WHERE promo_id = rule_id) AS pq, sum(qty) FILTER (WHERE promo_id = 'NO_PROMO') AS oq,
    sum(CAST(ROUND((net_amount) * 100) AS BIGINT)) FILTER (WHERE promo_id = rule_id) AS pn, sum(CAST(ROUND((net_amount) * 100) AS BIGINT)) FILTER (WHERE promo_id = 'NO_PROMO') AS onet,
    sum(CAST(ROUND((disc_amount) * 100) AS BIGINT)) FILTER (WHERE promo_id = rule_id) AS pd
  FROM c GROUP BY rule_id
)
SELECT r.promo_id, COALESCE(pl, 0) AS promo_lines, COALESCE(ol, 0) AS other_lines,
  CAST((CASE WHEN (pl) = 0 THEN NULL ELSE sign(((pq)::HUGEINT * 100)::HUGEINT) * sign((pl)::HUGEINT) * ((2 * abs(((pq)::HUGEINT * 100)::HUGEINT) + abs((pl)::HUGEINT)) // (2 * abs((pl)::HUGEINT))) END) AS DOUBLE) / 100 AS promo_units_per_line, CAST((CASE WHEN (ol) = 0 THEN NULL ELSE sign(((oq)::HUGEINT * 100)::HUGEINT) * sign((ol)::HUGEINT) * ((2 * abs(((oq)::HUGEINT * 100)::HUGEINT) + abs((ol)::HUGEINT)) // (2 * abs((ol)::HUGEINT))) END) AS DOUBLE) / 100 AS other_units_per_line,
  CAST((CASE WHEN ((pq)::HUGEINT * 100) = 0 THEN NULL ELSE sign(((pn)::HUGEINT * 100)::HUGEINT) * sign(((pq)::HUGEINT * 100)::HUGEINT) * ((2 * abs(((pn)::HUGEINT * 100)::HUGEINT) + abs(((pq)::HUGEINT * 100)::HUGEINT)) // (2 * abs(((pq)::HUGEINT * 100)::HUGEINT))) END) AS DOUBLE) / 100 AS promo_net_per_unit, CAST((CASE WHEN ((oq)::HUGEINT * 100) = 0 THEN NULL ELSE sign(((onet)::HUGEINT * 100)::HUGEINT) * sign(((oq)::HUGEINT * 100)::HUGEINT) * ((2 * abs(((onet)::HUGEINT * 100)::HUGEINT) + abs(((oq)::HUGEINT * 100)::HUGEINT)) // (2 * abs(((oq)::HUGEINT * 100)::HUGEINT))) END) AS DOUBLE) / 100 AS other_net_per_unit, CAST(pd AS DOUBLE) / 100 AS discount_given
FROM (SELECT DISTINCT promo_id FROM promos) r LEFT JOIN g ON r.promo_id = g.rule_id
