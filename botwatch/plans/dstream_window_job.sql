-- Flagged addresses per 120 s window sliding 60 s over the Kafka record timestamp, ranked per window,
-- with the arrival rules (cnt > 58, uniqCnt > 15, ratio > 2.5, NaN failing), for DuckDB.
WITH v AS (
  SELECT ip, unix_time, type, category_id, (epoch_us("timestamp") // 60000000) * 60 AS s FROM {read_topics} r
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
), f AS (
  SELECT *, CASE WHEN views > 0 THEN CAST(clicks AS DOUBLE) / views
                 WHEN clicks > 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END AS ratio
  FROM g
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 120) AS window_end, ip, cnt, uniqCnt, ratio,
       first_time, last_time,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, ip ASC NULLS LAST) AS INTEGER) AS rank
FROM f
WHERE cnt > 58 AND uniqCnt > 15 AND NOT isnan(ratio) AND ratio > 2.5
