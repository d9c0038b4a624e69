SELECT model_version, category, coalesce(prediction, 'unknown') AS prediction, count(*) AS rows
FROM scored_examples
GROUP BY ALL
