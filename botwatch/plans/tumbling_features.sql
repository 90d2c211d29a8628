-- Per (120 s tumbling window, ip) features of click_events, for DuckDB.
WITH g AS (
  SELECT (unix_time // 120) * 120 AS ws, ip,
         count(*) AS cnt,
         count(*) FILTER (WHERE lower(type) = 'click') AS clicks,
         count(*) FILTER (WHERE lower(type) = 'view') AS views,
         CAST(count(DISTINCT category_id) AS INTEGER) AS uniqCnt
  FROM click_events
  WHERE unix_time BETWEEN 0 AND 253402300799
  GROUP BY 1, 2
)
SELECT to_timestamp(ws) AS start, to_timestamp(ws + 120) AS "end", ip, cnt, clicks, views, uniqCnt,
       CASE WHEN views > 0 THEN CAST(clicks AS DOUBLE) / views
            WHEN clicks > 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST('NaN' AS DOUBLE) END AS ratio
FROM g
