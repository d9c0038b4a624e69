WITH labels AS (
    SELECT 'golden' AS source, category AS label FROM golden_examples
    UNION ALL SELECT 'predictions', predicted_category FROM inference_log WHERE predicted_category <> 'unknown'
    UNION ALL SELECT 'corrections', coalesce(corrected_category, category) FROM correction_batches
)
SELECT source, label, count(*) AS rows FROM labels
WHERE label IS NOT NULL AND label NOT IN (SELECT category FROM categories)
GROUP BY source, label
