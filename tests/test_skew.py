"""A request id holding half of all log rows: adaptive execution splits it.
All rows are made up for the test."""

from labelwise.operators import feedback as fb
from labelwise.operators import joins


def test_hot_request_id_is_split(spark):
    n = 20000
    log = spark.range(n).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'tkt-hot' ELSE concat('r', CAST(id AS STRING)) END AS request_id",
        "concat('text ', CAST(id AS STRING)) AS input_text", "'a' AS predicted_category",
        "concat('f', CAST(id % 50 AS STRING)) AS file_key", "CAST(id AS INT) AS line_no")
    corr = spark.range(n // 10).selectExpr(
        "CASE WHEN id < 3 THEN 'tkt-hot' ELSE concat('r', CAST(id * 2 + 1 AS STRING)) END AS request_id",
        "'b' AS category", "CAST(NULL AS STRING) AS corrected_category", "'batch' AS batch_key",
        "CAST(id AS INT) AS line_no", "timestamp'2024-04-01 00:00:00' AS received_at")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = fb.feedback_join(log, fb.normalize_corrections(corr))
        count = joined.count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    hot = n // 2
    assert count == hot * 3 + (n // 10 - 3)
    assert "SortMergeJoin" in final and "skew=true" in final, plan


def test_salted_join_equals_plain_join(spark):
    from collections import Counter

    n = 6000
    log = spark.range(n).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'tkt-hot' WHEN id % 3 = 1 THEN NULL ELSE concat('r', CAST(id AS STRING)) END"
        " AS request_id",
        "concat('text ', CAST(id AS STRING)) AS input_text", "'a' AS predicted_category",
        "concat('f', CAST(id % 7 AS STRING)) AS file_key", "CAST(id AS INT) AS line_no")
    corr = spark.range(400).selectExpr(
        "CASE WHEN id < 4 THEN 'tkt-hot' ELSE concat('r', CAST(id * 3 + 2 AS STRING)) END AS request_id",
        "CASE WHEN id % 2 = 0 THEN 'b' ELSE 'a' END AS category", "CAST(NULL AS STRING) AS corrected_category",
        "'batch' AS batch_key", "CAST(id AS INT) AS line_no", "timestamp'2024-04-01 00:00:00' AS received_at")
    normalized = fb.normalize_corrections(corr)
    plain = Counter(map(tuple, fb.feedback_join(log, normalized).collect()))
    salted = Counter(map(tuple, fb.feedback_join(log, normalized, hot_key_rows=100, salt_buckets=8).collect()))
    assert salted == plain and sum(plain.values()) == (n // 3) * 4 + 396
    cold = Counter(map(tuple, fb.feedback_join(log, normalized, hot_key_rows=10 ** 9).collect()))
    assert cold == plain


def test_a_request_id_with_a_third_of_the_log_is_found_and_spread(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1_000)
    log = spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'tkt-hot' WHEN id % 3 = 1 THEN NULL ELSE concat('r', CAST(id AS STRING)) END AS request_id",
        "'text' AS input_text", "'a' AS predicted_category", "concat('f', CAST(id % 7 AS STRING)) AS file_key", "CAST(id AS INT) AS line_no")
    assert [r[0] for r in joins.heavy_hitters(log, "request_id").collect()] == ["tkt-hot"]
    corrections = spark.createDataFrame([("tkt-hot", "b", "batch", 1, None), ("r2", "b", "batch", 2, None)],
                                        "request_id string, true_category string, batch_key string, line_no int, received_at timestamp")
    joined = fb.feedback_join(log, corrections.repartition(2))
    assert joined.count() == 10_001
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10_001)
    assert joins.heavy_hitters(log, "request_id").isEmpty() and joins.heavy_hitters(log.limit(0), "request_id").isEmpty()
