SELECT seq, coalesce(request_id, 'NO_ID') AS request_id, sent_at AS "timestamp", text,
       predicted_category, coalesce(true_category, 'UNKNOWN') AS true_category,
       coalesce(predicted_category = coalesce(true_category, 'UNKNOWN'), false) AS is_correct
FROM traffic_requests WHERE status = 'OK'
