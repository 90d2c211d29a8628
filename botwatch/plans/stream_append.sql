-- Detections an append-mode stream writes (300 s watermark, 60 s arrival micro-batches): counted
-- rows only, windows closed by the final watermark, for DuckDB.
WITH b AS (
  SELECT *, epoch_us(arrival_ts) // 60000000 AS batch FROM click_events
), m AS (
  SELECT batch, max(unix_time) FILTER (WHERE unix_time BETWEEN 0 AND 253402300799) AS bmax FROM b GROUP BY batch
), w AS (
  SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300 AS wm FROM m
), v AS (
  SELECT b.ip, b.type, b.category_id, (b.unix_time // 60) * 60 AS s, w.wm FROM b JOIN w USING (batch)
  WHERE b.unix_time BETWEEN 0 AND 253402300799
), x AS (
  SELECT ip, type, category_id, s AS ws, wm FROM v UNION ALL SELECT ip, type, category_id, s - 60 AS ws, wm FROM v
), g AS (
  SELECT ws, ip, count(*) AS cnt,
         count(*) FILTER (WHERE lower(type) = 'click') AS clicks,
         count(*) FILTER (WHERE lower(type) = 'view') AS views,
         CAST(count(DISTINCT category_id) AS INTEGER) AS uniqCnt
  FROM x WHERE wm IS NULL OR ws + 120 > wm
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
  AND ws + 120 <= (SELECT max(bmax) - 300 FROM m)
