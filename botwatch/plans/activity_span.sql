-- First and last event time per (120 s window sliding 60 s, ip), for DuckDB.
WITH v AS (
  SELECT ip, unix_time, (unix_time // 60) * 60 AS s
  FROM click_events WHERE unix_time BETWEEN 0 AND 253402300799
), w AS (
  SELECT ip, unix_time, s AS ws FROM v UNION ALL SELECT ip, unix_time, s - 60 FROM v
)
SELECT to_timestamp(ws) AS start, to_timestamp(ws + 120) AS "end", ip,
       count(*) AS cnt, min(unix_time) AS first_time, max(unix_time) AS last_time
FROM w GROUP BY ws, ip
