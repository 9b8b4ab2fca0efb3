-- needs: item_sales_base
SELECT item, count(*) AS lines, sum(qty) AS units, count(DISTINCT tx_date) AS days, sum(CAST(ROUND((net_amount) * 100) AS BIGINT)) AS rev,
  sum(qty * CAST(ROUND((unit_price) * 100) AS BIGINT)) AS shelf, sum(qty * CAST(ROUND((cost_price) * 100) AS BIGINT)) AS cost
FROM item_sales_base GROUP BY item
