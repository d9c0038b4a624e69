WITH b AS (
    SELECT category AS label, count(*) * 1.0 / sum(count(*)) OVER () AS pb
    FROM golden_examples WHERE split = 'train' AND category IS NOT NULL GROUP BY category
), c AS (
    SELECT model_version, coalesce(predicted_category, 'unknown') AS label, count(*) AS nc
    FROM inference_log GROUP BY ALL
), totals AS (
    SELECT model_version, sum(nc) AS rows FROM c GROUP BY model_version
), labels AS (
    SELECT label FROM b UNION SELECT label FROM c
), joint AS (
    SELECT t.model_version, t.rows, coalesce(b.pb, 0) AS pb, coalesce(c.nc, 0) * 1.0 / t.rows AS pc
    FROM totals t CROSS JOIN labels l
    LEFT JOIN b ON b.label = l.label
    LEFT JOIN c ON c.label = l.label AND c.model_version IS NOT DISTINCT FROM t.model_version
), js AS (
    SELECT model_version, rows,
           sqrt(greatest(0.0,
                0.5 * sum(CASE WHEN pb > 0 THEN pb * ln(pb / ((pb + pc) / 2)) ELSE 0 END)
              + 0.5 * sum(CASE WHEN pc > 0 THEN pc * ln(pc / ((pb + pc) / 2)) ELSE 0 END))) AS js_distance
    FROM joint GROUP BY model_version, rows
)
SELECT model_version, rows, js_distance, js_distance >= 0.1 AS drift FROM js
