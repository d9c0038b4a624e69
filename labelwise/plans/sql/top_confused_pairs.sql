WITH conf AS (
    SELECT model_version, category, coalesce(prediction, 'unknown') AS prediction, count(*) AS rows
    FROM scored_examples GROUP BY ALL
)
SELECT model_version,
       CAST(row_number() OVER (PARTITION BY model_version
                               ORDER BY rows DESC, category COLLATE "binary", prediction COLLATE "binary")
            AS INTEGER) AS rank,
       category, prediction, rows
FROM conf WHERE category <> prediction
QUALIFY rank <= 10
