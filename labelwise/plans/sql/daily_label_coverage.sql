WITH corrected AS (
    SELECT DISTINCT request_id FROM correction_batches WHERE request_id IS NOT NULL
)
SELECT CAST(timezone('UTC', l."timestamp") AS DATE) AS day, count(*) AS rows,
       count(c.request_id) AS corrected, count(c.request_id) / count(*) AS coverage
FROM inference_log l LEFT JOIN corrected c ON l.request_id = c.request_id
GROUP BY 1
