WITH latest AS (
    SELECT request_id, coalesce(corrected_category, category) AS true_category, batch_key, line_no
    FROM correction_batches
    WHERE request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY received_at DESC, batch_key DESC, line_no DESC) = 1
)
SELECT l.request_id, l.input_text, l.predicted_category, c.true_category,
       l.file_key, l.line_no, c.batch_key AS corr_batch_key, c.line_no AS corr_line_no
FROM inference_log l
JOIN latest c ON l.request_id = c.request_id
