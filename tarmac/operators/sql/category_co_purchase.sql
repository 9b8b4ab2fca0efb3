-- needs: _basket_lines
SELECT a.nationality, a.airline, a.category AS category_a, b.category AS category_b, count(DISTINCT a.tx_id) AS co_purchase_count
FROM _basket_lines a JOIN _basket_lines b ON a.tx_id = b.tx_id AND a.product_sku < b.product_sku
WHERE a.category IS NOT NULL AND b.category IS NOT NULL AND a.category <> b.category
GROUP BY ALL
