WITH pairs AS (
    SELECT l.request_id, l.input_text, l.predicted_category,
           coalesce(c.corrected_category, c.category) AS true_category
    FROM inference_log l
    JOIN correction_batches c ON l.request_id = c.request_id
)
SELECT example_id, split, CAST(NULL AS VARCHAR) AS request_id, text, category, 'golden' AS source,
       CAST(1.0 AS DOUBLE) AS sample_weight, false AS is_misclassified
FROM golden_examples
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), request_id, input_text, true_category, 'feedback',
       CASE WHEN predicted_category IS NOT DISTINCT FROM true_category THEN 1.0 ELSE 2.0 END,
       predicted_category IS DISTINCT FROM true_category
FROM pairs
WHERE input_text IS NOT NULL AND true_category IS NOT NULL
  AND regexp_matches(input_text, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
