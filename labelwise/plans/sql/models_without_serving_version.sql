SELECT DISTINCT model_name, 'no servable version' AS error
FROM model_versions m
WHERE NOT EXISTS (
    SELECT 1 FROM model_versions v
    WHERE v.model_name = m.model_name
      AND (list_contains(coalesce(v.aliases, []), 'champion') OR list_contains(coalesce(v.aliases, []), 'chempion')
           OR v.stage IN ('Production', 'Prod') OR lower(trim(v.champion_tag)) IN ('true', '1', 'yes')))
