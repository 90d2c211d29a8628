-- Per (120 s arrival window sliding 60 s, ip) features, for DuckDB.
WITH v AS (
  SELECT ip, unix_time, type, category_id, (epoch_us(arrival_ts) // 60000000) * 60 AS s FROM click_events
), w AS (
  SELECT ip, unix_time, type, category_id, s AS ws FROM v
  UNION ALL SELECT ip, unix_time, type, category_id, s - 60 FROM v
), g AS (
  SELECT ws, ip, count(*) AS cnt,
         count(*) FILTER (WHERE lower(type) = 'click') AS clicks,
         count(*) FILTER (WHERE lower(type) = 'view') AS views,
         CAST(count(DISTINCT category_id) AS INTEGER) AS uniqCnt,
         min(unix_time) AS first_time, max(unix_time) AS last_time
  FROM w GROUP BY ws, ip
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 120) AS window_end, ip, cnt, uniqCnt,
       CASE WHEN views > 0 THEN CAST(clicks AS DOUBLE) / views
            WHEN clicks > 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END AS ratio,
       first_time, last_time
FROM g
