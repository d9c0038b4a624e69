WITH ruled AS (
    SELECT model_name, version, version_id,
           CASE WHEN list_contains(coalesce(aliases, []), 'champion') THEN 0
                WHEN list_contains(coalesce(aliases, []), 'chempion') THEN 1
                WHEN stage = 'Production' THEN 2
                WHEN stage = 'Prod' THEN 3
                WHEN lower(trim(champion_tag)) IN ('true', '1', 'yes') THEN 4 END AS p
    FROM model_versions
)
SELECT model_name, version, version_id,
       CASE WHEN p <= 1 THEN 'alias' WHEN p <= 3 THEN 'stage' ELSE 'tag' END AS rule
FROM ruled WHERE p IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY p, version DESC) = 1
