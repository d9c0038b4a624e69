WITH bad AS (
    SELECT batch_key FROM correction_batches
    GROUP BY batch_key
    HAVING count(*) FILTER (WHERE request_id IS NULL OR text IS NULL OR category IS NULL) > 0
)
SELECT batch_key, line_no, request_id, text, category,
       coalesce(model_version, 'unknown') AS model_version, received_at AS ingested_at
FROM correction_batches
WHERE batch_key NOT IN (SELECT batch_key FROM bad)
