-- Each address's overlapping or touching flagged windows merged into sessions, for DuckDB.
WITH d AS (
  SELECT *, max(utime_end) OVER (PARTITION BY ip ORDER BY utime_start, utime_end
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM {detect_bots} x
), s AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR utime_start > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY utime_start, utime_end ROWS UNBOUNDED PRECEDING) AS session
  FROM d
)
SELECT ip, min(utime_start) AS session_start, max(utime_end) AS session_end, count(*) AS windows,
       max(cnt) AS peak_cnt, max(uniqCnt) AS peak_uniqCnt
FROM s GROUP BY ip, session
