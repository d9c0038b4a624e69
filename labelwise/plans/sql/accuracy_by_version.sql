SELECT model_version, count(*) AS rows,
       count(*) FILTER (WHERE category = coalesce(prediction, 'unknown')) AS correct,
       count(*) FILTER (WHERE category = coalesce(prediction, 'unknown')) / count(*) AS accuracy
FROM scored_examples
GROUP BY model_version
