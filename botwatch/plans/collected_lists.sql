-- Non-null types and categories per (120 s window sliding 60 s, ip), duplicates kept, for DuckDB.
WITH v AS (
  SELECT ip, type, category_id, (unix_time // 60) * 60 AS s
  FROM click_events WHERE unix_time BETWEEN 0 AND 253402300799
), w AS (
  SELECT ip, type, category_id, s AS ws FROM v UNION ALL SELECT ip, type, category_id, s - 60 FROM v
)
SELECT to_timestamp(ws) AS start, to_timestamp(ws + 120) AS "end", ip,
       coalesce(list(type) FILTER (WHERE type IS NOT NULL), []) AS types,
       coalesce(list(category_id) FILTER (WHERE category_id IS NOT NULL), []) AS categories
FROM w GROUP BY ws, ip
