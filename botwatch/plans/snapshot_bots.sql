-- Flagged arrival groups with their window's volume, end as UTC text and rank by count, for DuckDB.
WITH a AS (
  SELECT *, sum(cnt) OVER (PARTITION BY window_start) AS total_events FROM {arrival_features} x
)
SELECT window_start, window_end, ip, cnt, uniqCnt, ratio, first_time, last_time, total_events,
       strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS batch_time,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, ip ASC NULLS LAST) AS INTEGER) AS rank
FROM a
WHERE cnt > 58 AND uniqCnt > 15 AND NOT isnan(ratio) AND ratio > 2.5
