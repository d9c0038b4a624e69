SELECT request_id, coalesce(corrected_category, category) AS true_category,
       batch_key, line_no, received_at
FROM correction_batches
