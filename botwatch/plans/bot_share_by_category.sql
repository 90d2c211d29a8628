-- Per category and UTC hour: requests, those in a flagged (window, ip) group, and the share, for DuckDB.
WITH ev AS (
  SELECT ip, category_id, (unix_time // 60) * 60 AS s, (unix_time // 3600) * 3600 AS h
  FROM click_events WHERE unix_time BETWEEN 0 AND 253402300799
), d AS (
  SELECT DISTINCT ip, utime_start FROM {detect_bots} x
), m AS (
  SELECT ev.*, EXISTS (
    SELECT 1 FROM d WHERE d.ip IS NOT DISTINCT FROM ev.ip AND d.utime_start IN (ev.s, ev.s - 60)
  ) AS bot
  FROM ev
)
SELECT to_timestamp(h) AS hour, category_id, count(*) AS requests,
       count(*) FILTER (WHERE bot) AS bot_requests,
       CAST(count(*) FILTER (WHERE bot) AS DOUBLE) / count(*) AS bot_share
FROM m GROUP BY h, category_id
