WITH base AS (
    SELECT example_id, category FROM golden_examples WHERE category IS NOT NULL
), tot AS (
    SELECT count(*) AS n, CAST(ceil(count(*) * 0.2) AS BIGINT) AS t,
           CAST(floor(count(*) * 0.2) AS BIGINT) AS f FROM base
), cls AS (
    SELECT category, count(*) AS nc FROM base GROUP BY category
), choice AS (
    SELECT (SELECT min(nc) FROM cls) >= 2 AND f >= (SELECT count(*) FROM cls)
           AND n - t >= (SELECT count(*) FROM cls) AS stratified
    FROM tot
), strat_rank AS (
    SELECT example_id, category,
           row_number() OVER (PARTITION BY category
                              ORDER BY md5('42:' || CAST(example_id AS VARCHAR)), example_id) AS rn
    FROM base
), quota AS (
    SELECT c.category, (c.nc * (tot.n - tot.t)) // tot.n AS q0,
           (c.nc * (tot.n - tot.t)) % tot.n AS rem
    FROM cls c, tot
), extra AS (
    SELECT category, row_number() OVER (ORDER BY rem DESC, category COLLATE "binary") AS r FROM quota
), leftover AS (
    SELECT (SELECT n - t FROM tot) - sum(q0) AS k FROM quota
), stratified AS (
    SELECT s.example_id, s.category,
           CASE WHEN s.rn <= q.q0 + CASE WHEN e.r <= (SELECT k FROM leftover) THEN 1 ELSE 0 END
                THEN 'train' ELSE 'test' END AS split
    FROM strat_rank s JOIN quota q USING (category) JOIN extra e USING (category)
), plain AS (
    SELECT example_id, category,
           CASE WHEN n = 1 OR rn <= n - CAST(ceil(n * 0.2) AS BIGINT) THEN 'train' ELSE 'test' END AS split
    FROM (SELECT example_id, category,
                 row_number() OVER (ORDER BY md5('42:' || CAST(example_id AS VARCHAR)), example_id) AS rn,
                 count(*) OVER () AS n
          FROM base)
)
SELECT example_id, category, split, 'stratified' AS strategy FROM stratified
WHERE (SELECT stratified FROM choice)
UNION ALL
SELECT example_id, category, split, 'random' AS strategy FROM plain
WHERE NOT (SELECT stratified FROM choice)
