-- Detections summarised per address, for DuckDB.
SELECT ip, count(*) AS windows, min(utime_start) AS first_start, max(utime_end) AS last_end,
       max(cnt) AS max_cnt, max(uniqCnt) AS max_uniqCnt, sum(cnt) AS total_cnt
FROM {detect_bots} d
GROUP BY ip
