-- Distinct categories of every (window, ip) group, for DuckDB.
SELECT start, "end", ip, uniqCnt FROM {window_features} f
