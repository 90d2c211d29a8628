-- Rows more than 300 s behind the greatest event time of rows that arrived strictly earlier, for DuckDB.
WITH v AS (SELECT * FROM click_events WHERE unix_time BETWEEN 0 AND 253402300799),
s AS (
  SELECT *, max(unix_time) OVER (ORDER BY arrival_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS seen
  FROM v
)
SELECT ip, unix_time, type, category_id, arrival_ts, seen - unix_time AS lag_s
FROM s WHERE unix_time < seen - 300
