SELECT log_date, count(*) AS rows,
       count(*) - count(DISTINCT (file_key, line_no)) AS repeated_lines,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS undated,
       count(*) FILTER (WHERE CAST(timezone('UTC', "timestamp") AS DATE) < CAST(log_date AS DATE)) AS late,
       count(*) FILTER (WHERE input_text IS NULL OR NOT regexp_matches(input_text, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) AS blank_text,
       count(*) FILTER (WHERE predicted_category IS NULL) AS null_prediction,
       count(*) FILTER (WHERE predicted_category = 'unknown') AS unknown_prediction
FROM inference_log GROUP BY log_date
