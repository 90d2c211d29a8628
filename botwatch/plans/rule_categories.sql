-- Window groups touching more than 15 distinct categories, for DuckDB.
SELECT start, "end", ip, uniqCnt FROM {window_features} f WHERE uniqCnt > 15
