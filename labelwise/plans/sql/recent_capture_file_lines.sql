SELECT file_key, date_trunc('millisecond', file_modified) AS file_modified, line
FROM capture_lines
WHERE file_modified >= TIMESTAMPTZ '2024-04-30 00:00:00+00'
