WITH s AS (
    SELECT model_version, category, coalesce(prediction, 'unknown') AS prediction, 'overall' AS slice
    FROM scored_examples
    UNION ALL
    SELECT model_version, category, coalesce(prediction, 'unknown'), source
    FROM scored_examples WHERE source IN ('golden', 'feedback')
), classes AS (
    SELECT model_version, slice, category AS class FROM s
    UNION SELECT model_version, slice, prediction FROM s
), stats AS (
    SELECT c.model_version, c.slice, c.class,
           count(*) FILTER (WHERE s.category = c.class) AS support,
           count(*) FILTER (WHERE s.prediction = c.class) AS predicted,
           count(*) FILTER (WHERE s.category = c.class AND s.prediction = c.class) AS tp
    FROM classes c JOIN s ON s.model_version = c.model_version AND s.slice = c.slice
    GROUP BY ALL
)
SELECT model_version, slice, sum(support) AS rows,
       CAST(sum(tp) / sum(support) AS DOUBLE) AS accuracy,
       CAST(sum(CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0 END * support)
            / sum(support) AS DOUBLE) AS f1_weighted
FROM stats GROUP BY model_version, slice
