-- Window features as the SQL functions compute them, for DuckDB.
SELECT start, "end", ip, cnt, uniqCnt, ratio FROM {window_features} f
