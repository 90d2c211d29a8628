-- Window groups with more than 59 requests, for DuckDB.
SELECT start, "end", ip, cnt FROM {window_features} f WHERE cnt > 59
