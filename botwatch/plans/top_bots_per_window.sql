-- The ten busiest detections of each window, for DuckDB.
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY start ORDER BY cnt DESC, ip ASC NULLS LAST) AS INTEGER) AS rank
  FROM {detect_bots} d
) WHERE rank <= 10
