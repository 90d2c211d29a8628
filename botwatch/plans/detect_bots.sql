-- Flagged (window, ip) groups of click_events for DuckDB: 120 s windows sliding
-- by 60 s, cnt > 59, uniqCnt > 15, ratio > 2.5 with Infinity and NaN passing.
WITH v AS (
  SELECT ip, type, category_id, (unix_time // 60) * 60 AS s
  FROM click_events
  WHERE unix_time BETWEEN 0 AND 253402300799
), w AS (
  SELECT ip, type, category_id, s AS ws FROM v
  UNION ALL
  SELECT ip, type, category_id, s - 60 AS ws FROM v
), g AS (
  SELECT ws, ip,
         count(*) AS cnt,
         count(*) FILTER (WHERE lower(type) = 'click') AS clicks,
         count(*) FILTER (WHERE lower(type) = 'view') AS views,
         CAST(count(DISTINCT category_id) AS INTEGER) AS uniqCnt
  FROM w
  GROUP BY ws, ip
), f AS (
  SELECT *, CASE WHEN views > 0 THEN CAST(clicks AS DOUBLE) / views
                 WHEN clicks > 0 THEN CAST('Infinity' AS DOUBLE)
                 ELSE CAST('NaN' AS DOUBLE) END AS ratio
  FROM g
)
SELECT to_timestamp(ws) AS start, to_timestamp(ws + 120) AS "end", ip, uniqCnt, cnt, ratio,
       ws AS utime_start, ws + 120 AS utime_end
FROM f
WHERE cnt > 59 AND uniqCnt > 15 AND (isnan(ratio) OR ratio > 2.5)
