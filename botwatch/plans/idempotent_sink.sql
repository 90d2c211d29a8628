-- Alert rows of each batch's first delivery, one per distinct row, for DuckDB.
SELECT DISTINCT detector_id, batch_id, written_at, alert FROM (
  SELECT *, min(written_at) OVER (PARTITION BY detector_id, batch_id) AS first_at FROM alert_feed
) WHERE written_at = first_at
