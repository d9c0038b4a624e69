WITH pairs AS (
    SELECT l.request_id, l.input_text, l.predicted_category,
           coalesce(c.corrected_category, c.category) AS true_category,
           l.file_key, l.line_no, c.batch_key AS corr_batch_key, c.line_no AS corr_line_no
    FROM inference_log l
    JOIN correction_batches c ON l.request_id = c.request_id
)
SELECT request_id, file_key, line_no, corr_batch_key, corr_line_no,
       input_text AS text, true_category AS category, 'feedback' AS source,
       CASE WHEN predicted_category IS NOT DISTINCT FROM true_category THEN 1.0 ELSE 2.0 END
           AS sample_weight,
       predicted_category IS DISTINCT FROM true_category AS is_misclassified
FROM pairs
WHERE input_text IS NOT NULL AND true_category IS NOT NULL
  AND regexp_matches(input_text, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
