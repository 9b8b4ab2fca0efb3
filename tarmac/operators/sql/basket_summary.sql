-- needs: _basket_lines
SELECT tx_id, nationality, airline, count(line_no) AS items_in_basket, count(DISTINCT category) AS distinct_categories,
  CAST(sum(CAST(ROUND((net_amount) * 100) AS BIGINT)) AS DOUBLE) / 100 AS basket_revenue,
  COALESCE(array_to_string(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), ' | '), '') AS categories_in_basket
FROM _basket_lines GROUP BY tx_id, nationality, airline
