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
), macro AS (
    SELECT model_version, avg(f1) AS f1_macro FROM per_class GROUP BY model_version
), roles AS (
    SELECT '5' AS model_version, 'champion' AS role UNION ALL SELECT '6', 'challenger'
), scored AS (
    SELECT r.model_version, r.role, m.f1_macro FROM roles r LEFT JOIN macro m USING (model_version)
), decision AS (
    SELECT (SELECT f1_macro FROM scored WHERE role = 'champion') IS NULL
           OR coalesce((SELECT f1_macro FROM scored WHERE role = 'challenger'), -1e308)
              >= (SELECT f1_macro FROM scored WHERE role = 'champion') AS promoted
)
SELECT model_version, role, CAST(f1_macro AS DOUBLE) AS f1_macro,
       CASE WHEN role = 'challenger' THEN CASE WHEN promoted THEN 'Production' ELSE 'Staging' END
            ELSE CASE WHEN promoted THEN 'Archived' ELSE 'Production' END END AS new_stage
FROM scored, decision
