-- Groups passing exactly two of the three rules, for DuckDB.
WITH f AS (
  SELECT *, cnt > 59 AS r, uniqCnt > 15 AS c, (isnan(ratio) OR ratio > 2.5) AS q FROM {window_features} x
)
SELECT start, "end", ip, cnt, uniqCnt, ratio,
       CASE WHEN NOT r THEN 'rate' WHEN NOT c THEN 'categories' ELSE 'ratio' END AS failed
FROM f
WHERE CAST(r AS INTEGER) + CAST(c AS INTEGER) + CAST(q AS INTEGER) = 2
