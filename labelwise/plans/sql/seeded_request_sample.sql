SELECT seq, text, true_category FROM traffic_requests
ORDER BY md5('42:' || CAST(seq AS VARCHAR)), seq LIMIT 200
