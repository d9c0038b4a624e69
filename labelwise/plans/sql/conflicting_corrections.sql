SELECT request_id, count(*) AS corrections,
       list_sort(list_distinct(list(coalesce(corrected_category, category))
                               FILTER (WHERE coalesce(corrected_category, category) IS NOT NULL))) AS labels,
       arg_max(coalesce(corrected_category, category), (received_at, batch_key, line_no)) AS latest_label
FROM correction_batches
WHERE request_id IS NOT NULL
GROUP BY request_id
HAVING count(DISTINCT coalesce(corrected_category, category)) > 1
