-- Detections numbered inside their window by cnt desc, ip asc (null last), for DuckDB.
SELECT *, CAST(row_number() OVER (PARTITION BY start ORDER BY cnt DESC, ip ASC NULLS LAST) AS INTEGER) AS rank
FROM {detect_bots} d
