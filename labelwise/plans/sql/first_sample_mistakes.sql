WITH sample AS (
    SELECT seq FROM traffic_requests ORDER BY md5('42:' || CAST(seq AS VARCHAR)), seq LIMIT 200
)
SELECT t.seq, substring(t.text, 1, 50) AS text_head, t.true_category, t.predicted_category
FROM traffic_requests t JOIN sample USING (seq)
WHERE t.status = 'OK' AND t.true_category IS NOT NULL
  AND t.predicted_category IS DISTINCT FROM t.true_category
ORDER BY t.seq LIMIT 5
