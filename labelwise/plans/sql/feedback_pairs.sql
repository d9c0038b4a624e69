SELECT l.request_id, l.input_text, l.predicted_category,
       coalesce(c.corrected_category, c.category) AS true_category,
       l.file_key, l.line_no, c.batch_key AS corr_batch_key, c.line_no AS corr_line_no
FROM inference_log l
JOIN correction_batches c ON l.request_id = c.request_id
