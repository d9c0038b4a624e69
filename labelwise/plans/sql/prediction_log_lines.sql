SELECT request_id, "timestamp", model_name, model_version, input_text, predicted_category, log_date
FROM inference_log
