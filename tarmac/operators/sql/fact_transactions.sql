SELECT tx_id, line_no, ts AS tx_timestamp, CAST(ts AS DATE) AS sale_date, CAST(hour(ts) AS INTEGER) AS sale_hour,
  customer_id, flight_id, COALESCE(event_id, 'NORMAL') AS event_id, product_sku, abs(qty) AS qty,
  unit_price, net_amount, disc_amount,
  CASE WHEN disc_amount IS NULL THEN NULL WHEN nc + dc = 0 THEN 0.0 ELSE CAST((CASE WHEN (nc + dc) = 0 THEN NULL ELSE sign(((dc)::HUGEINT * 10000)::HUGEINT) * sign((nc + dc)::HUGEINT) * ((2 * abs(((dc)::HUGEINT * 10000)::HUGEINT) + abs((nc + dc)::HUGEINT)) // (2 * abs((nc + dc)::HUGEINT))) END) AS DOUBLE) / 100 END AS disc_pct,
  COALESCE(promo_id, 'NO_PROMO') AS promo_id,
  CASE WHEN payment_method IS NULL THEN 'UNKNOWN'
       WHEN pm IN ('CREDIT/DEBIT CARD', 'CREDIT CARD', 'DEBIT CARD', 'VISA', 'MASTERCARD', 'AMEX', 'CC') THEN 'CARD' WHEN pm = 'CASH' THEN 'CASH'
       WHEN pm IN ('ALIPAY', 'WECHAT PAY', 'DIGITAL WALLET', 'APPLE PAY', 'GOOGLE PAY', 'SAMSUNG PAY') THEN 'DIGITAL_WALLET' WHEN pm = 'UNKNOWN' THEN 'UNKNOWN'
       ELSE CASE WHEN payment_method IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(payment_method)), ''), lambda c, i: CASE WHEN i = 1 OR regexp_matches(string_split(lower(trim(payment_method)), '')[i - 1], '[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]') THEN upper(c) ELSE c END), '') END END AS payment_method,
  CASE pm WHEN 'DIGITAL WALLET' THEN 'OTHER' WHEN 'ALIPAY' THEN 'ALIPAY' WHEN 'WECHAT PAY' THEN 'WECHAT_PAY'
       WHEN 'APPLE PAY' THEN 'APPLE_PAY' WHEN 'GOOGLE PAY' THEN 'GOOGLE_PAY' WHEN 'SAMSUNG PAY' THEN 'SAMSUNG_PAY' END AS digital_wallet_provider
FROM (
  SELECT *, (CASE WHEN regexp_full_match(tx_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tx_time, '%Y-%m-%d %H:%M:%S') END) AS ts, CAST(ROUND((net_amount) * 100) AS BIGINT) AS nc, CAST(ROUND((disc_amount) * 100) AS BIGINT) AS dc, upper(trim(payment_method)) AS pm
  FROM raw_transactions
  WHERE tx_id IS NOT NULL AND net_amount >= 0
  QUALIFY row_number() OVER (PARTITION BY tx_id, line_no ORDER BY tx_time DESC NULLS FIRST, customer_id ASC NULLS LAST,
    flight_id ASC NULLS LAST, event_id ASC NULLS LAST, product_sku ASC NULLS LAST, qty ASC NULLS LAST, unit_price ASC NULLS LAST,
    net_amount ASC NULLS LAST, disc_amount ASC NULLS LAST, promo_id ASC NULLS LAST, payment_method ASC NULLS LAST, landed_at ASC NULLS LAST) = 1
)
