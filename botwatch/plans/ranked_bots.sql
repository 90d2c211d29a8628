-- Detections numbered by cnt desc, end desc, ip asc (null last), for DuckDB.
SELECT *, CAST(row_number() OVER (ORDER BY cnt DESC, "end" DESC, ip ASC NULLS LAST) AS INTEGER) AS rank
FROM {detect_bots} d
