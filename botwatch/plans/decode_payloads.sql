-- Every Kafka record with the event fields of its value (null when it is a tombstone, not UTF-8,
-- or holds no event), parsed like a landed line, for DuckDB.
WITH l AS (
  SELECT topic, "partition", "offset", "timestamp",
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(try(decode(value)), '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g'), '^\[', ''), '[,\]]$', ''), '^\s+|\s+$', '', 'g') AS s
  FROM kafka_records
), p AS (
  SELECT *, coalesce(s LIKE '{%}' AND json_valid(s), false) AS obj FROM l
), j AS (
  SELECT *, CASE WHEN obj THEN json_type(CAST(s AS JSON)) = 'OBJECT' ELSE false END AS parsed FROM p
), f AS (
  SELECT topic, "partition", "offset", "timestamp", parsed,
         CASE WHEN parsed THEN json_extract_string(s, '$.ip') END AS ip,
         CASE WHEN parsed THEN json_extract_string(s, '$.unix_time') END AS t,
         CASE WHEN parsed THEN json_extract_string(s, '$.type') END AS type,
         CASE WHEN parsed THEN json_extract_string(s, '$.category_id') END AS c
  FROM j
)
SELECT topic, "partition", "offset", ip,
       CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS unix_time,
       type,
       CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS category_id
FROM f
