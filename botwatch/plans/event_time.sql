-- Events with their epoch-second instant, for DuckDB.
SELECT ip, unix_time, type, category_id,
       CASE WHEN unix_time BETWEEN 0 AND 253402300799 THEN make_timestamptz(unix_time * 1000000) END AS tstamp
FROM click_events
