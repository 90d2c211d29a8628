-- Valid alert lines of alert_feed as typed fields, repeats kept, for DuckDB: six comma-separated
-- fields, trimmed; integer start, end, cnt, uniqCnt; non-empty ip; decimal, Infinity or NaN ratio.
WITH p AS (
  SELECT detector_id, batch_id, written_at,
         list_transform(string_split(alert, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS g
  FROM alert_feed
), t AS (
  SELECT detector_id, batch_id, written_at, g[3] AS ip,
         TRY_CAST(g[1] AS BIGINT) AS utime_start, TRY_CAST(g[2] AS BIGINT) AS utime_end,
         TRY_CAST(g[4] AS BIGINT) AS cnt, TRY_CAST(g[5] AS INTEGER) AS uniqCnt,
         TRY_CAST(g[6] AS DOUBLE) AS ratio,
         len(g) = 6
           AND regexp_full_match(g[1], '[+-]?[0-9]+') AND regexp_full_match(g[2], '[+-]?[0-9]+')
           AND regexp_full_match(g[4], '[+-]?[0-9]+') AND regexp_full_match(g[5], '[+-]?[0-9]+')
           AND length(g[3]) > 0
           AND (regexp_full_match(g[6], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR g[6] IN ('Infinity', 'NaN')) AS ok
  FROM p
)
SELECT detector_id, batch_id, written_at, ip, utime_start, utime_end, cnt, uniqCnt, ratio
FROM t
WHERE ok AND utime_start IS NOT NULL AND utime_end IS NOT NULL AND cnt IS NOT NULL AND uniqCnt IS NOT NULL
