WITH lines AS (
    SELECT DISTINCT l.file_key, l.line_no, l.request_id, l.input_text, s.score,
           coalesce(l.predicted_category, 'unknown') AS predicted_category
    FROM inference_log l
    JOIN prediction_scores s ON s.file_key = l.file_key AND s.line_no = l.line_no
    WHERE s.score IS NOT NULL AND NOT isnan(s.score)
      AND regexp_matches(l.input_text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
      AND l.request_id NOT IN (SELECT request_id FROM correction_batches WHERE request_id IS NOT NULL)
      AND l.input_text NOT IN (SELECT text FROM golden_examples WHERE text IS NOT NULL)
), texts AS (
    SELECT *, row_number() OVER (PARTITION BY input_text ORDER BY score, file_key, line_no) AS copy FROM lines
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY predicted_category ORDER BY score, file_key, line_no) AS rank
    FROM texts WHERE copy = 1
)
SELECT predicted_category, rank, file_key, line_no, request_id, input_text, score FROM ranked WHERE rank <= 20
