SELECT batch_key, count(*) FILTER (WHERE request_id IS NULL OR text IS NULL OR category IS NULL) AS invalid_rows
FROM correction_batches
GROUP BY batch_key
HAVING count(*) FILTER (WHERE request_id IS NULL OR text IS NULL OR category IS NULL) > 0
