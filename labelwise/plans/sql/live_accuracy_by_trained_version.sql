WITH latest AS (
    SELECT request_id, coalesce(corrected_category, category) AS true_category
    FROM correction_batches WHERE request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY received_at DESC, batch_key DESC, line_no DESC) = 1
), served AS (
    SELECT l.model_name, l.model_version, count(*) AS predictions, min(l."timestamp") AS first_seen,
           max(l."timestamp") AS last_seen, count(c.true_category) AS corrected,
           count(*) FILTER (WHERE l.predicted_category = c.true_category) AS correct
    FROM inference_log l LEFT JOIN latest c ON l.request_id = c.request_id
    GROUP BY l.model_name, l.model_version
), registered AS (
    SELECT * FROM model_versions
    QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY version_id DESC) = 1
)
SELECT s.*, CASE WHEN s.corrected > 0 THEN s.correct / s.corrected END AS live_accuracy,
       r.version_id, r.data_version, r.weighted_f1
FROM served s LEFT JOIN registered r
  ON s.model_name = r.model_name AND s.model_version = CAST(r.version AS VARCHAR)
