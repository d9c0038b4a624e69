"""The daily feedback decision: combine input drift and online quality into an action.

Drift with good quality asks for new labels; lower quality without drift asks
for revised labels; both ask for retraining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise import params
from labelwise.functions.text import code_points
from labelwise.functions.time import utc_date
from labelwise.operators import drift
from labelwise.operators import feedback as fb
from labelwise.session import use_utc
from labelwise.tables import read_table


def daily_actions(log: DataFrame, corrections: DataFrame, baseline_lengths: DataFrame,
                  floor: float = params.QUALITY_FLOOR) -> DataFrame:
    """Per UTC day of the log: rows, drift of text length, quality from corrections, action."""
    dated = log.where(F.col("timestamp").isNotNull()).withColumn("day", utc_date(F.col("timestamp")))
    rows = dated.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    lengths = dated.select("day", code_points(F.col("input_text")).alias("value"))
    drifted = drift.drift_by_group(baseline_lengths, lengths, "day")
    pairs = dated.select("day", "request_id", "predicted_category").join(
        fb.normalize_corrections(corrections).select("request_id", "true_category"), "request_id")
    quality = pairs.groupBy("day").agg(F.avg(F.coalesce(
        (F.col("predicted_category") == F.col("true_category")), F.lit(False)).cast("double")).alias("quality"))
    out = rows.join(drifted, "day", "left").join(quality, "day", "left")
    low = F.coalesce(F.col("quality") < F.lit(float(floor)), F.lit(False))
    has_drift = F.coalesce(F.col("drift"), F.lit(False))
    action = (F.when(has_drift & low, F.lit("retrain"))
              .when(has_drift, F.lit("collect_labels"))
              .when(low, F.lit("revise_labels"))
              .otherwise(F.lit("none")))
    return out.select("day", "rows", "drift", "quality", action.alias("action"))


def feedback_action(spark: SparkSession, tables: str, floor: float = params.QUALITY_FLOOR) -> DataFrame:
    """The action for each day with log rows: none, collect labels, revise labels or retrain."""
    use_utc(spark)
    golden = read_table(spark, tables, "golden_examples").where(F.col("split") == "train")
    baseline = golden.select(code_points(F.col("text")).alias("value"))
    return daily_actions(read_table(spark, tables, "inference_log"),
                         read_table(spark, tables, "correction_batches"), baseline, floor)


def retrain_candidates(spark: SparkSession, tables: str,
                       floor: float = params.QUALITY_FLOOR) -> DataFrame:
    """Cleaned feedback rows logged on days whose action is 'retrain'.

    These are the corrected predictions a retraining run would add first.  The
    retrain days (at most one row per day) are broadcast into a semi join.
    """
    use_utc(spark)
    golden = read_table(spark, tables, "golden_examples").where(F.col("split") == "train")
    baseline = golden.select(code_points(F.col("text")).alias("value"))
    log = read_table(spark, tables, "inference_log")
    corrections = read_table(spark, tables, "correction_batches")
    days = daily_actions(log, corrections, baseline, floor).where(F.col("action") == "retrain").select("day")
    dated = (log.where(F.col("timestamp").isNotNull())
             .withColumn("day", utc_date(F.col("timestamp")))
             .join(F.broadcast(days), "day", "left_semi"))
    pairs = fb.feedback_join(dated, fb.normalize_corrections(corrections))
    return fb.feedback_clean(fb.feedback_weights(pairs))
