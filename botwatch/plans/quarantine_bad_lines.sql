-- Landed lines that hold no event, as written, with reason 'empty' or 'malformed', for DuckDB.
SELECT c.file_name, c.line_no, c.value,
       CASE WHEN length(regexp_replace(regexp_replace(c.value, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g')) = 0
            THEN 'empty' ELSE 'malformed' END AS reason
FROM click_lines c JOIN {parse_log_lines} p USING (file_name, line_no)
WHERE NOT p.parsed
