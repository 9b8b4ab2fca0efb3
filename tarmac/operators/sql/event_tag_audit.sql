-- needs: fact_transactions, tag_events, dim_events
SELECT f.tx_id, f.line_no, f.sale_date, NULLIF(f.event_id, 'NORMAL') AS recorded_event_id, t.tagged_event_id AS expected_event_id,
  COALESCE(NULLIF(f.event_id, 'NORMAL') IN (SELECT event_id FROM dim_events), false) AS recorded_known
FROM fact_transactions f JOIN tag_events t USING (tx_id, line_no)
WHERE NULLIF(f.event_id, 'NORMAL') IS DISTINCT FROM t.tagged_event_id
