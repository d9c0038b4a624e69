WITH c AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, model_name, model_version, count(*) AS rows
    FROM inference_log GROUP BY ALL
)
SELECT day, model_name, model_version, rows, rows / sum(rows) OVER (PARTITION BY day) AS share FROM c
