WITH base AS (
    SELECT example_id, category FROM golden_examples WHERE category IS NOT NULL
), ranked AS (
    SELECT example_id, category,
           row_number() OVER (PARTITION BY category
                              ORDER BY md5('42:' || CAST(example_id AS VARCHAR)), example_id) AS rn
    FROM base
), tot AS (
    SELECT count(*) AS n, CAST(ceil(count(*) * 0.2) AS BIGINT) AS t FROM base
), cls AS (
    SELECT category, count(*) AS nc FROM base GROUP BY category
), quota AS (
    SELECT c.category, (c.nc * (tot.n - tot.t)) // tot.n AS q0,
           (c.nc * (tot.n - tot.t)) % tot.n AS rem
    FROM cls c, tot
), leftover AS (
    SELECT (SELECT n - t FROM tot) - sum(q0) AS k FROM quota
), extra AS (
    SELECT category, row_number() OVER (ORDER BY rem DESC, category COLLATE "binary") AS r FROM quota
)
SELECT r.example_id, r.category,
       CASE WHEN r.rn <= q.q0 + CASE WHEN e.r <= (SELECT k FROM leftover) THEN 1 ELSE 0 END
            THEN 'train' ELSE 'test' END AS split
FROM ranked r JOIN quota q USING (category) JOIN extra e USING (category)
