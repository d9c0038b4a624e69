SELECT count(*) AS requests, count(*) FILTER (WHERE status = 'OK') AS successes,
       count(*) - count(*) FILTER (WHERE status = 'OK') AS failures,
       count(*) FILTER (WHERE status = 'OK' AND predicted_category = true_category) AS correct,
       CASE WHEN count(*) FILTER (WHERE status = 'OK') > 0
            THEN count(*) FILTER (WHERE status = 'OK' AND predicted_category = true_category)
                 / count(*) FILTER (WHERE status = 'OK') END AS accuracy,
       avg(latency_s) AS mean_latency_s
FROM traffic_requests
