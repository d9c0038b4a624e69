WITH latest AS (
    SELECT request_id, coalesce(corrected_category, category) AS true_category
    FROM correction_batches WHERE request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY received_at DESC, batch_key DESC, line_no DESC) = 1
), lines AS (
    SELECT DISTINCT file_key, line_no, request_id, model_version,
           coalesce(predicted_category, 'unknown') AS prediction
    FROM inference_log
), scores AS (
    SELECT DISTINCT file_key, line_no, score FROM prediction_scores WHERE score IS NOT NULL AND NOT isnan(score)
), scored AS (
    SELECT l.model_version, l.prediction, c.true_category, s.score
    FROM lines l JOIN scores s USING (file_key, line_no) JOIN latest c ON l.request_id = c.request_id
    WHERE c.true_category IS NOT NULL
), classes AS (
    SELECT model_version, true_category AS class FROM scored UNION SELECT model_version, prediction FROM scored
), thresholds AS (
    SELECT CAST(unnest([0, 0.5, 0.6, 0.7, 0.8, 0.9]) AS DOUBLE) AS threshold
), outcomes AS (
    SELECT k.model_version, k.class, t.threshold,
           count(*) FILTER (WHERE s.true_category = k.class) AS support,
           count(*) FILTER (WHERE s.prediction = k.class AND s.score >= t.threshold) AS kept,
           count(*) FILTER (WHERE s.prediction = k.class AND s.score < t.threshold) AS reviewed,
           count(*) FILTER (WHERE s.prediction = k.class AND s.true_category = k.class
                                  AND s.score >= t.threshold) AS hits
    FROM classes k CROSS JOIN thresholds t
    JOIN scored s ON s.model_version IS NOT DISTINCT FROM k.model_version
                 AND (s.true_category = k.class OR s.prediction = k.class)
    GROUP BY k.model_version, k.class, t.threshold
)
SELECT model_version, class, threshold, support, kept, reviewed,
       CASE WHEN kept > 0 THEN hits / kept ELSE 0 END AS precision,
       CASE WHEN support > 0 THEN hits / support ELSE 0 END AS recall
FROM outcomes
