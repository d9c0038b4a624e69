WITH pairs AS (
    SELECT l.request_id, l.input_text, l.predicted_category,
           coalesce(c.corrected_category, c.category) AS true_category,
           l.file_key, l.line_no, c.batch_key, c.line_no AS corr_line_no
    FROM inference_log l JOIN correction_batches c ON l.request_id = c.request_id
), base AS (
    SELECT 'f:' || request_id || ':' || file_key || ':' || CAST(line_no AS VARCHAR) || ':' || batch_key
               || ':' || CAST(corr_line_no AS VARCHAR) AS row_id,
           input_text AS text, true_category AS category, 'feedback' AS source,
           CASE WHEN predicted_category IS NOT DISTINCT FROM true_category THEN 1.0 ELSE 2.0 END AS sample_weight,
           predicted_category IS DISTINCT FROM true_category AS is_misclassified
    FROM pairs
    WHERE input_text IS NOT NULL AND true_category IS NOT NULL AND regexp_matches(input_text, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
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
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY md5('42:' || row_id), row_id) AS rn FROM base
), quota AS (
    SELECT c.category, (c.nc * (tot.n - tot.t)) // tot.n AS q0, (c.nc * (tot.n - tot.t)) % tot.n AS rem
    FROM cls c, tot
), extra AS (
    SELECT category, row_number() OVER (ORDER BY rem DESC, category COLLATE "binary") AS r FROM quota
), leftover AS (
    SELECT (SELECT n - t FROM tot) - sum(q0) AS k FROM quota
), stratified AS (
    SELECT CASE WHEN s.rn <= q.q0 + CASE WHEN e.r <= (SELECT k FROM leftover) THEN 1 ELSE 0 END
                THEN 'train' ELSE 'test' END AS split,
           s.row_id, s.text, s.category, s.source, s.sample_weight, s.is_misclassified
    FROM strat_rank s JOIN quota q USING (category) JOIN extra e USING (category)
), plain AS (
    SELECT CASE WHEN n = 1 OR rn <= n - CAST(ceil(n * 0.2) AS BIGINT) THEN 'train' ELSE 'test' END AS split,
           row_id, text, category, source, sample_weight, is_misclassified
    FROM (SELECT *, row_number() OVER (ORDER BY md5('42:' || row_id), row_id) AS rn, count(*) OVER () AS n
          FROM base)
), training_set AS (
    SELECT split, 'g:' || CAST(example_id AS VARCHAR) AS row_id, text, category, 'golden' AS source,
           CAST(1.0 AS DOUBLE) AS sample_weight, false AS is_misclassified
    FROM golden_examples
    UNION ALL SELECT * FROM stratified WHERE (SELECT stratified FROM choice)
    UNION ALL SELECT * FROM plain WHERE NOT (SELECT stratified FROM choice)
), fit AS (
    SELECT row_id, category FROM training_set WHERE split = 'train' AND category IS NOT NULL
), sizes AS (
    SELECT count(*) AS n, count(DISTINCT category) AS k FROM fit
), per_class AS (
    SELECT category, count(*) AS nc FROM fit GROUP BY category
)
SELECT f.row_id, f.category, sizes.n * 1.0 / (sizes.k * p.nc) AS class_weight
FROM fit f JOIN per_class p USING (category), sizes
