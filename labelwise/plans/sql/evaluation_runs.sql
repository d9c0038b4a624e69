WITH req AS (
    SELECT DISTINCT data_version AS requested FROM model_versions WHERE data_version IS NOT NULL
    UNION SELECT DISTINCT replace(data_version, 'v', 'x') FROM model_versions WHERE data_version IS NOT NULL
), exact AS (
    SELECT r.requested, m.run_name, m.version_id FROM req r JOIN model_versions m ON m.data_version = r.requested
    QUALIFY row_number() OVER (PARTITION BY r.requested ORDER BY m.created_at DESC) = 1
), recent AS (
    SELECT * FROM model_versions ORDER BY created_at DESC LIMIT 200
), named AS (
    SELECT r.requested, m.run_name, m.version_id FROM req r JOIN recent m
      ON contains(m.run_name, substring(r.requested, 2))
    QUALIFY row_number() OVER (PARTITION BY r.requested ORDER BY m.created_at DESC) = 1
)
SELECT r.requested, coalesce(e.run_name, n.run_name) AS run_name,
       coalesce(e.version_id, n.version_id) AS version_id,
       CASE WHEN e.run_name IS NOT NULL THEN 'data_version' WHEN n.run_name IS NOT NULL THEN 'name' END AS rule
FROM req r LEFT JOIN exact e USING (requested) LEFT JOIN named n USING (requested)
