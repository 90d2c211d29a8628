-- Events after the CSV round trip: the four columns, empty text read back as null, for DuckDB.
SELECT unix_time, category_id, nullif(ip, '') AS ip, nullif(type, '') AS type FROM click_events
