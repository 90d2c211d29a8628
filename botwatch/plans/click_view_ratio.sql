-- Click-to-view ratio of every (window, ip) group, for DuckDB.
SELECT start, "end", ip, ratio FROM {window_features} f
