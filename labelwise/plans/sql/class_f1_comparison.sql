WITH s AS (
    SELECT model_version, category, coalesce(prediction, 'unknown') AS prediction FROM scored_examples
), classes AS (
    SELECT model_version, category AS class FROM s UNION SELECT model_version, prediction FROM s
), stats AS (
    SELECT c.model_version, c.class,
           (SELECT count(*) FROM s WHERE s.model_version = c.model_version AND s.category = c.class) AS support,
           (SELECT count(*) FROM s WHERE s.model_version = c.model_version AND s.prediction = c.class) AS predicted,
           (SELECT count(*) FROM s WHERE s.model_version = c.model_version AND s.category = c.class
                                     AND s.prediction = c.class) AS tp
    FROM classes c
), per_class AS (
    SELECT model_version, class, support, predicted, tp,
           CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
           CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall,
           CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0 END AS f1
    FROM stats
)
SELECT coalesce(b.class, c.class) AS class,
       greatest(coalesce(b.support, 0), coalesce(c.support, 0)) AS support,
       CAST(coalesce(b.f1, 0) AS DOUBLE) AS f1_base, CAST(coalesce(c.f1, 0) AS DOUBLE) AS f1_cand,
       CAST(coalesce(c.f1, 0) - coalesce(b.f1, 0) AS DOUBLE) AS delta
FROM (SELECT * FROM per_class WHERE model_version = '5') b
FULL JOIN (SELECT * FROM per_class WHERE model_version = '6') c ON b.class = c.class
