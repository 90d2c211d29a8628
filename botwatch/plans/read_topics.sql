-- Kafka records whose value holds an event, with position and arrival time, for DuckDB.
WITH l AS (
  SELECT topic, "partition", "offset", "timestamp",
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(try(decode(value)), '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g'), '^\[', ''), '[,\]]$', ''), '^\s+|\s+$', '', 'g') AS s
  FROM kafka_records
), p AS (
  SELECT *, coalesce(s LIKE '{%}' AND json_valid(s), false) AS obj FROM l
), j AS (
  SELECT * FROM p WHERE obj AND json_type(CAST(s AS JSON)) = 'OBJECT'
)
SELECT topic, "partition", "offset", "timestamp",
       json_extract_string(s, '$.ip') AS ip,
       CASE WHEN regexp_full_match(json_extract_string(s, '$.unix_time'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(s, '$.unix_time') AS BIGINT) END AS unix_time,
       json_extract_string(s, '$.type') AS type,
       CASE WHEN regexp_full_match(json_extract_string(s, '$.category_id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(s, '$.category_id') AS INTEGER) END AS category_id
FROM j
