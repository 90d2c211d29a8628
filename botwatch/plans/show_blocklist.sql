-- Entries live at the newest stored creation time, one per trimmed address, for DuckDB.
WITH t AS (SELECT max(created_at) AS as_of FROM blocklist_entries),
e AS (
  SELECT regexp_replace(ip, '^\s+|\s+$', '', 'g') AS ip, utime_end, created_at, expires_at
  FROM blocklist_entries
  WHERE utime_end IS NOT NULL AND length(regexp_replace(ip, '^\s+|\s+$', '', 'g')) > 0
), live AS (
  SELECT e.* FROM e, t WHERE created_at <= t.as_of AND (expires_at IS NULL OR t.as_of < expires_at)
)
SELECT ip, utime_end, created_at, expires_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY utime_end DESC, created_at DESC, expires_at DESC NULLS FIRST) AS n
  FROM live
) WHERE n = 1
