WITH p AS (SELECT DISTINCT segment, choice, CAST(weight AS DOUBLE) AS weight FROM category_prefs),
s AS (SELECT segment, sum(weight) AS tot FROM p GROUP BY segment),
cats AS (SELECT DISTINCT category FROM cost_ratios),
miss AS (
  SELECT s.segment, c.category AS choice FROM s, cats c
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.segment = s.segment AND p.choice = c.category)
),
nm AS (SELECT segment, count(*) AS n FROM miss GROUP BY segment),
w AS (
  SELECT segment, choice, weight FROM p
  UNION ALL SELECT m.segment, m.choice, greatest(0.0, 100.0 - s.tot) / nm.n FROM miss m JOIN s USING (segment) JOIN nm USING (segment)
)
SELECT segment, choice, weight,
  CASE WHEN sum(weight) OVER (PARTITION BY segment) = 0 THEN 1.0 / count(*) OVER (PARTITION BY segment)
       ELSE weight / sum(weight) OVER (PARTITION BY segment) END AS share
FROM w
