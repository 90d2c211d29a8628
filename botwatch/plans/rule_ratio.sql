-- Window groups whose click-to-view ratio is above 2.5 (Infinity and NaN pass), for DuckDB.
SELECT start, "end", ip, ratio FROM {window_features} f WHERE isnan(ratio) OR ratio > 2.5
