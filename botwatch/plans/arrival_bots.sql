-- Flagged (arrival window, ip) groups: cnt > 58, uniqCnt > 15, ratio > 2.5 with NaN failing, for DuckDB.
SELECT * FROM {arrival_features} a WHERE cnt > 58 AND uniqCnt > 15 AND NOT isnan(ratio) AND ratio > 2.5
