"""Drift of served traffic over several features, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.functions.text import code_points
from labelwise.operators import drift
from labelwise.tables import read_table

FEATURES = ("text_len", "time_of_day", "score")
BASELINE_MONTH = "2024-01-01"


def log_features(log: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per dated log line and feature: month, feature, value (null if the line lacks it).

    Lines equal in file_key and line_no count once, in both tables.
    """
    line, day = ["file_key", "line_no"], 86_400_000_000
    rows = log.where(F.col("timestamp").isNotNull()).dropDuplicates(line).join(
        scores.select(*line, "score").dropDuplicates(line), line, "left")
    values = {"text_len": code_points(F.col("input_text")).cast("double"),
              "time_of_day": F.pmod(F.unix_micros("timestamp"), F.lit(day)) / 1e6,
              "score": F.when(~F.isnan("score"), F.col("score"))}
    return rows.select(F.trunc("timestamp", "month").alias("month"), F.inline(F.array(*(
        F.struct(F.lit(name).alias("feature"), values[name].alias("value")) for name in FEATURES))))


def monthly_drift(values: DataFrame, baseline_month: str = BASELINE_MONTH) -> DataFrame:
    """Test each month's values (month, feature, value) against those of the baseline month.

    The baseline's size and number of distinct values choose each feature's test.  Values are
    reduced to counts first.  The baseline's counts are repeated once per tested month, which
    is no more than the months' own data.
    """
    counts = values.groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    sizes = counts.groupBy("month", "feature").agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("n"), F.count("value").alias("distinct")).checkpoint()
    base_month = F.col("month") == F.lit(baseline_month).cast("date")
    base_sizes = {r["feature"]: r for r in sizes.where(base_month).collect()}
    months = [r["month"] for r in sizes.where(~base_month).select("month").distinct().collect()]
    current = counts.where(~base_month & F.col("value").isNotNull())
    repeated = counts.where(base_month & F.col("value").isNotNull()).select(
        F.explode(F.lit(months).cast("array<date>")).alias("month"), "feature", "value", F.col("n").alias("nb"), F.lit(0).alias("nc"))
    joint = (current.select("month", "feature", "value", F.lit(0).alias("nb"), F.col("n").alias("nc")).unionAll(repeated)
             .groupBy("month", "feature", "value").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc")))

    by, chosen = ("month", "feature"), {"ks": [], "wasserstein": [], "categorical": []}
    for name, size in base_sizes.items():
        if size["n"]:
            chosen[drift.choose_test(size["n"], size["distinct"])].append(name)
    of = lambda kind: joint.where(F.col("feature").isin(chosen[kind]))
    results = []
    if chosen["ks"]:
        results.append(drift.ks_result(drift.with_curves(of("ks"), *by), *by).select(*by, F.lit("ks").alias("test"), "statistic", "drift"))
    if chosen["wasserstein"]:
        results.append(drift.wasserstein_result(drift.with_curves(of("wasserstein"), *by), *by)
                       .select(*by, F.lit("wasserstein").alias("test"), F.col("normalized").alias("statistic"), "drift"))
    if chosen["categorical"]:
        results.append(drift.categorical_result(of("categorical"), *by).select(*by, "test", "statistic", "drift"))

    base = sizes.where(base_month).select("feature", F.col("n").alias("n_baseline"))
    rows = (sizes.where(~base_month).select(*by, F.col("n").alias("n_current")).join(F.broadcast(base), "feature", "left")
            .na.fill(0, ["n_baseline"]))
    tests = results[0] if results else rows.select(*by, F.lit(None).cast("string").alias("test"), F.lit(None).cast("double").alias("statistic"),
                                                   F.lit(None).cast("boolean").alias("drift"))
    for more in results[1:]:
        tests = tests.unionByName(more)
    tests = tests.where(F.col("drift").isNotNull())
    month = Window.partitionBy("month")
    share = F.try_divide(F.count_if("drift").over(month), F.count("drift").over(month))
    return (rows.join(tests, [*by], "left").withColumn("drift_share", share)
            .select(*by, "n_baseline", "n_current", "test", "statistic", "drift", "drift_share",
                    (F.col("drift_share") >= drift.DRIFT_SUMMARY_SHARE).alias("dataset_drift")))


def log_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Drift of text length, time of day and model score for each month of the log against the first."""
    return monthly_drift(log_features(read_table(spark, tables, "inference_log"), read_table(spark, tables, "prediction_scores")))
