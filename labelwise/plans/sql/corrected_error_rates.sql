WITH latest AS (
    SELECT request_id, coalesce(corrected_category, category) AS true_category
    FROM correction_batches WHERE request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY received_at DESC, batch_key DESC, line_no DESC) = 1
), pairs AS (
    SELECT l.model_version, CAST(timezone('UTC', l."timestamp") AS DATE) AS day,
           l.predicted_category, c.true_category
    FROM inference_log l JOIN latest c ON l.request_id = c.request_id
    WHERE c.true_category IS NOT NULL
)
SELECT model_version, day, count(*) AS corrected,
       count(*) FILTER (WHERE predicted_category IS DISTINCT FROM true_category) AS wrong,
       count(*) FILTER (WHERE predicted_category IS DISTINCT FROM true_category) / count(*) AS error_rate
FROM pairs GROUP BY model_version, day
