-- needs: fact_transactions
WITH versions AS (
  SELECT *, CAST(ROUND(net_amount * 100) AS BIGINT) AS cents,
    CASE WHEN regexp_full_match(tx_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(date_trunc('month', try_strptime(tx_time, '%Y-%m-%d %H:%M:%S')) AS DATE) END AS month
  FROM raw_transactions
  WHERE tx_id IS NOT NULL AND net_amount >= 0
), months AS (
  SELECT DISTINCT month AS sale_month FROM versions WHERE month IS NOT NULL
), at_close AS (
  SELECT sale_month, month, tx_id, line_no, cents
  FROM versions JOIN months ON landed_at < sale_month + INTERVAL 1 MONTH + INTERVAL 3 DAY
  QUALIFY row_number() OVER (PARTITION BY sale_month, tx_id, line_no ORDER BY tx_time DESC NULLS FIRST, customer_id ASC NULLS LAST,
    flight_id ASC NULLS LAST, event_id ASC NULLS LAST, product_sku ASC NULLS LAST, qty ASC NULLS LAST, unit_price ASC NULLS LAST,
    net_amount ASC NULLS LAST, disc_amount ASC NULLS LAST, promo_id ASC NULLS LAST, payment_method ASC NULLS LAST, landed_at ASC NULLS LAST) = 1
), closed AS (
  SELECT sale_month, tx_id, line_no, cents AS was FROM at_close WHERE month = sale_month
), now AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, tx_id, line_no, CAST(ROUND(net_amount * 100) AS BIGINT) AS is_now
  FROM fact_transactions WHERE sale_date IS NOT NULL
)
SELECT sale_month, COALESCE(sum(was), 0) / 100.0::DOUBLE AS revenue_at_close, COALESCE(sum(is_now), 0) / 100.0::DOUBLE AS revenue_now,
  COALESCE(sum(is_now) FILTER (WHERE was IS NULL), 0) / 100.0::DOUBLE AS added_revenue,
  COALESCE(sum(was) FILTER (WHERE is_now IS NULL), 0) / 100.0::DOUBLE AS removed_revenue,
  COALESCE(sum(is_now - was), 0) / 100.0::DOUBLE AS corrected_revenue, count(*) FILTER (WHERE is_now <> was) AS corrected_lines
FROM closed FULL JOIN now USING (sale_month, tx_id, line_no)
GROUP BY sale_month
