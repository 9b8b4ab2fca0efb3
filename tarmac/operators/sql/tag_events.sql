-- needs: fact_transactions, dim_events
SELECT f.tx_id, f.line_no, f.sale_date,
  (SELECT min(e.event_id) FROM dim_events e WHERE f.sale_date BETWEEN e.start_date AND e.end_date) AS tagged_event_id
FROM fact_transactions f
