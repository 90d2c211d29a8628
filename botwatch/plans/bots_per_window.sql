-- Events and flagged addresses per sliding window, for DuckDB.
SELECT start, "end", sum(cnt) AS events,
       count(*) FILTER (WHERE cnt > 59 AND uniqCnt > 15 AND (isnan(ratio) OR ratio > 2.5)) AS bots
FROM {window_features} f
GROUP BY start, "end"
