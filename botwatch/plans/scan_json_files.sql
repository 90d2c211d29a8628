-- Landed lines that hold an event, as typed events, for DuckDB.
SELECT file_name, line_no, ip, unix_time, type, category_id FROM {parse_log_lines} p WHERE parsed
