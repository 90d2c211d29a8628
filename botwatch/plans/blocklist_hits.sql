-- Requests per blocklist entry while it was live, for DuckDB.  Needs a view
-- blocklist_timeline (ip, created_at, expires_at) next to click_events.
SELECT t.ip, t.created_at, t.expires_at,
       count(e.ip) AS hits,
       count(e.ip) FILTER (WHERE lower(e.type) = 'click') AS clicks
FROM blocklist_timeline t
LEFT JOIN click_events e
  ON regexp_replace(e.ip, '^\s+|\s+$', '', 'g') = t.ip
 AND e.arrival_ts >= t.created_at AND e.arrival_ts < t.expires_at
GROUP BY t.ip, t.created_at, t.expires_at
