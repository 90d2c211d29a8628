-- Events per 120 s window sliding 60 s with the end as UTC text, for DuckDB.
WITH v AS (
  SELECT (unix_time // 60) * 60 AS s FROM click_events WHERE unix_time BETWEEN 0 AND 253402300799
), w AS (SELECT s AS ws FROM v UNION ALL SELECT s - 60 FROM v)
SELECT to_timestamp(ws) AS start, to_timestamp(ws + 120) AS "end", count(*) AS events,
       strftime(make_timestamp((ws + 120) * 1000000), '%Y-%m-%d %H:%M:%S.%g') AS batch_time
FROM w GROUP BY ws
