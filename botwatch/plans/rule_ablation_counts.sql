-- Detections with all three rules and with each one left out, for DuckDB.
WITH f AS (
  SELECT *, cnt > 59 AS r, uniqCnt > 15 AS c, (isnan(ratio) OR ratio > 2.5) AS q FROM {window_features} x
)
SELECT count(*) AS groups,
       count(*) FILTER (WHERE r AND c AND q) AS detections,
       count(*) FILTER (WHERE r AND c AND q AND ratio = CAST('Infinity' AS DOUBLE)) AS infinite,
       count(*) FILTER (WHERE r AND c AND q AND isnan(ratio)) AS nan,
       (SELECT count(*) FROM (SELECT DISTINCT ip FROM f WHERE r AND c AND q)) AS flagged_ips,
       count(*) FILTER (WHERE c AND q) AS without_rate,
       count(*) FILTER (WHERE r AND q) AS without_categories,
       count(*) FILTER (WHERE r AND c) AS without_ratio
FROM f
