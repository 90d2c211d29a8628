-- Events in their one-line log form, for DuckDB.
SELECT coalesce(CAST(unix_time AS VARCHAR), 'null') || ', ' || coalesce(ip, 'null')
       || ', ratio:' || coalesce(type, 'null') || ', categ_cnt:' || coalesce(CAST(category_id AS VARCHAR), 'null') AS line
FROM click_events
