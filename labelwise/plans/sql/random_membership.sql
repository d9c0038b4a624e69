WITH ranked AS (
    SELECT example_id, category,
           row_number() OVER (ORDER BY md5('42:' || CAST(example_id AS VARCHAR)), example_id) AS rn,
           count(*) OVER () AS n
    FROM golden_examples
)
SELECT example_id, category,
       CASE WHEN n = 1 OR rn <= n - CAST(ceil(n * 0.2) AS BIGINT) THEN 'train' ELSE 'test' END AS split
FROM ranked
