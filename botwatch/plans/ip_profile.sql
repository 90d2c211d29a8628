-- Per-address profile over the whole click log, for DuckDB.
WITH g AS (
  SELECT ip, count(*) AS cnt,
         count(*) FILTER (WHERE lower(type) = 'click') AS clicks,
         count(*) FILTER (WHERE lower(type) = 'view') AS views,
         CAST(count(DISTINCT category_id) AS INTEGER) AS uniqCnt,
         min(unix_time) AS first_time, max(unix_time) AS last_time
  FROM click_events GROUP BY ip
), latest AS (
  SELECT ip, type AS latest_type, category_id AS latest_category FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY unix_time DESC, type DESC NULLS LAST, category_id DESC NULLS LAST) AS n
    FROM click_events WHERE unix_time IS NOT NULL
  ) WHERE n = 1
)
SELECT g.ip, cnt, clicks, views,
       CASE WHEN views > 0 THEN CAST(clicks AS DOUBLE) / views
            WHEN clicks > 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END AS ratio,
       uniqCnt, first_time, last_time, latest_type, latest_category
FROM g LEFT JOIN latest ON g.ip IS NOT DISTINCT FROM latest.ip
