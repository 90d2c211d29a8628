-- Rows a 300 s watermark ignores, per (window, ip), with 60 s arrival micro-batches, for DuckDB.
WITH b AS (
  SELECT *, epoch_us(arrival_ts) // 60000000 AS batch FROM click_events
), m AS (
  SELECT batch, max(unix_time) FILTER (WHERE unix_time BETWEEN 0 AND 253402300799) AS bmax FROM b GROUP BY batch
), w AS (
  SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300 AS wm FROM m
), v AS (
  SELECT b.ip, (b.unix_time // 60) * 60 AS s, w.wm FROM b JOIN w USING (batch)
  WHERE b.unix_time BETWEEN 0 AND 253402300799
), x AS (
  SELECT ip, s AS ws, wm FROM v UNION ALL SELECT ip, s - 60 AS ws, wm FROM v
)
SELECT to_timestamp(ws) AS start, to_timestamp(ws + 120) AS "end", ip, count(*) AS dropped
FROM x WHERE wm IS NOT NULL AND ws + 120 <= wm
GROUP BY ws, ip
