SELECT request_id, "timestamp", model_name, model_version, input_text, predicted_category,
       log_date, file_key, line_no
FROM inference_log
WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
