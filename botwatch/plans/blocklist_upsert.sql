-- Stored blocklist merged with the detector's flags at the newest stored creation time, for DuckDB:
-- a stored entry keeps its creation and expiry and takes the greater end; a new address gets an
-- entry created at the clock, expiring 90 s later.
WITH t AS (SELECT max(created_at) AS clock FROM blocklist_entries),
e AS (
  SELECT regexp_replace(ip, '^\s+|\s+$', '', 'g') AS ip, utime_end, created_at, expires_at
  FROM blocklist_entries
  WHERE utime_end IS NOT NULL AND length(regexp_replace(ip, '^\s+|\s+$', '', 'g')) > 0
), stored AS (
  SELECT ip, utime_end, created_at, expires_at FROM (
    SELECT e.*, row_number() OVER (PARTITION BY ip ORDER BY utime_end DESC, created_at DESC, expires_at DESC NULLS FIRST) AS n
    FROM e, t WHERE created_at <= t.clock AND (expires_at IS NULL OR t.clock < expires_at)
  ) WHERE n = 1
), det AS (
  SELECT regexp_replace(ip, '^\s+|\s+$', '', 'g') AS ip, max(utime_end) AS new_end
  FROM {detect_bots} d WHERE ip IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.ip, d.ip) AS ip,
       CASE WHEN s.utime_end IS NULL THEN d.new_end WHEN d.new_end IS NULL THEN s.utime_end
            ELSE greatest(s.utime_end, d.new_end) END AS utime_end,
       CASE WHEN s.ip IS NOT NULL THEN s.created_at ELSE t.clock END AS created_at,
       CASE WHEN s.ip IS NOT NULL THEN s.expires_at ELSE t.clock + INTERVAL 90 SECOND END AS expires_at
FROM stored s FULL OUTER JOIN det d ON s.ip = d.ip, t
