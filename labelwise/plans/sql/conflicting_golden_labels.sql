SELECT text, count(*) AS rows,
       list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS labels,
       arg_max(category, (CASE WHEN split = 'train' THEN 0 ELSE 1 END, example_id)) AS kept_label
FROM golden_examples
WHERE text IS NOT NULL
GROUP BY text
HAVING count(DISTINCT category) > 1
