-- Every landed line with its event fields, for DuckDB: strip a byte-order mark, outer white space,
-- one leading '[' and one trailing ',' or ']'; the rest must be one JSON object.
WITH l AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(value, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g'), '^\[', ''), '[,\]]$', ''), '^\s+|\s+$', '', 'g') AS s
  FROM click_lines
), p AS (
  SELECT *, coalesce(s LIKE '{%}' AND json_valid(s), false) AS obj FROM l
), j AS (
  SELECT *, CASE WHEN obj THEN json_type(CAST(s AS JSON)) = 'OBJECT' ELSE false END AS parsed FROM p
), f AS (
  SELECT file_name, line_no, parsed,
         CASE WHEN parsed THEN json_extract_string(s, '$.ip') END AS ip,
         CASE WHEN parsed THEN json_extract_string(s, '$.unix_time') END AS t,
         CASE WHEN parsed THEN json_extract_string(s, '$.type') END AS type,
         CASE WHEN parsed THEN json_extract_string(s, '$.category_id') END AS c
  FROM j
)
SELECT file_name, line_no, parsed, ip,
       CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS unix_time,
       type,
       CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS category_id
FROM f
