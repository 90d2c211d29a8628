-- Latest event per address (ties: greatest type, then category; null least), for DuckDB.
SELECT ip, unix_time, type, category_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY unix_time DESC, type DESC NULLS LAST, category_id DESC NULLS LAST) AS n
  FROM click_events WHERE unix_time IS NOT NULL
) WHERE n = 1
