-- needs: fact_transactions, dim_flights
WITH lines AS (
  SELECT tx_id, tx_timestamp, CAST(ROUND(net_amount * 100) AS BIGINT) AS cents,
    (SELECT min(departure_timestamp) FROM dim_flights d WHERE d.flight_id = f.flight_id AND d.departure_timestamp >= f.tx_timestamp) AS departure, flight_id
  FROM fact_transactions f
), sums AS (
  SELECT d.flight_status, CAST(CAST(epoch(departure - tx_timestamp) AS BIGINT) // 1800 * 30 AS INTEGER) AS lead_from_min, count(DISTINCT tx_id) AS baskets, sum(cents) AS rev
  FROM lines l LEFT JOIN dim_flights d ON l.flight_id = d.flight_id AND l.departure = d.departure_timestamp
  GROUP BY 1, 2
), shares AS (
  SELECT *, sum(rev) OVER (PARTITION BY flight_status) AS total FROM sums
)
SELECT flight_status, lead_from_min, baskets, rev / 100.0::DOUBLE AS revenue,
  CASE WHEN total > 0 THEN CAST((20000 * rev + total) // (2 * total) AS DOUBLE) / 100 END AS revenue_share
FROM shares
