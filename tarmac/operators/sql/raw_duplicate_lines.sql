SELECT tx_id, line_no, raw_rows, distinct_versions, raw_rows - dl AS exact_repeats, first_landed, last_landed,
  CASE WHEN NOT null_wins THEN best END AS surviving_tx_time
FROM (
  SELECT tx_id, line_no, count(*) AS raw_rows, count(DISTINCT row(tx_id, line_no, tx_time, customer_id, flight_id, event_id, product_sku, qty, unit_price, net_amount, disc_amount, promo_id, payment_method)) AS distinct_versions,
    count(DISTINCT row(tx_id, line_no, tx_time, customer_id, flight_id, event_id, product_sku, qty, unit_price, net_amount, disc_amount, promo_id, payment_method, landed_at)) AS dl, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
    COALESCE(bool_or(net_amount >= 0 AND tx_time IS NULL), false) AS null_wins,
    max(tx_time) FILTER (WHERE net_amount >= 0) AS best
  FROM raw_transactions WHERE tx_id IS NOT NULL GROUP BY tx_id, line_no HAVING count(*) > 1
)
