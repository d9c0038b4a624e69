"""How served model versions do on the predictions that people corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise import params
from labelwise.operators import feedback as fb
from labelwise.tables import read_table

#: Scores below which a prediction could be sent to human review, in ascending order.
REVIEW_THRESHOLDS = (0.0, 0.5, 0.6, 0.7, 0.8, 0.9)


def _true_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The label of each request's latest correction; a latest correction without a label gives no row."""
    corrections = fb.normalize_corrections(read_table(spark, tables, "correction_batches"))
    return (fb.latest_corrections(corrections).where(F.col("true_category").isNotNull())
            .select("request_id", "true_category"))


def model_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Each served model version with its live accuracy, its training data and its stored test score.

    Every log row counts, repeated lines included.  Versions that the registry does not
    know keep their row, with null registry columns.
    """
    log = read_table(spark, tables, "inference_log").select(
        "request_id", "timestamp", "model_name", "model_version", "predicted_category")
    served = (log.join(_true_labels(spark, tables), "request_id", "left").groupBy("model_name", "model_version")
              .agg(F.count(F.lit(1)).alias("predictions"), F.min("timestamp").alias("first_seen"),
                   F.max("timestamp").alias("last_seen"), F.count("true_category").alias("corrected"),
                   F.count_if(F.col("predicted_category") == F.col("true_category")).alias("correct")))
    registered = (read_table(spark, tables, "model_versions")
                  .groupBy("model_name", F.col("version").cast("string").alias("model_version"))
                  .agg(F.max_by(F.struct("version_id", "data_version", "weighted_f1"), "version_id").alias("entry")))
    return served.join(registered, ["model_name", "model_version"], "left").select(
        *served.columns, F.try_divide("correct", "corrected").alias("live_accuracy"), "entry.version_id",
        "entry.data_version", "entry.weighted_f1")


def review_outcomes(scored: DataFrame, thresholds: tuple[float, ...] = REVIEW_THRESHOLDS) -> DataFrame:
    """Precision and recall per model version and class when low scores go to review.

    ``scored`` has model_version, true_category, prediction and score, none of the last
    three null.  Its rows are first counted by label pair and by the number of ascending
    ``thresholds`` that the score reaches, so all thresholds share one pass.
    """
    reached = sum((F.col("score") >= t).cast("int") for t in thresholds)
    counts = (scored.groupBy("model_version", "true_category", "prediction", reached.alias("reached"))
              .agg(F.count(F.lit(1)).alias("n")))
    each = counts.select("*", F.posexplode(F.array(*map(F.lit, thresholds))).alias("place", "threshold"))
    kept = F.when(F.col("reached") > F.col("place"), F.col("n")).otherwise(0)
    right = F.when(F.col("true_category") == F.col("prediction"), kept).otherwise(0)
    none = F.lit(0).cast("long")
    as_true = F.struct(F.col("true_category").alias("class"), F.col("n").alias("support"), none.alias("kept"),
                       none.alias("reviewed"), right.alias("right"))
    as_predicted = F.struct(F.col("prediction").alias("class"), none.alias("support"), kept.alias("kept"),
                            (F.col("n") - kept).alias("reviewed"), none.alias("right"))
    report = (each.select("model_version", "threshold", F.inline(F.array(as_true, as_predicted)))
              .groupBy("model_version", "class", "threshold")
              .agg(*(F.sum(c).alias(c) for c in ("support", "kept", "reviewed", "right"))))
    return report.select("model_version", "class", "threshold", "support", "kept", "reviewed",
                         F.coalesce(F.try_divide("right", "kept"), F.lit(0.0)).alias("precision"),
                         F.coalesce(F.try_divide("right", "support"), F.lit(0.0)).alias("recall"))


def class_threshold_report(spark: SparkSession, tables: str) -> DataFrame:
    """What a review threshold would cost and gain: precision and recall per model version and class.

    Takes part: every log line with a score whose request has a corrected label.  Lines
    delivered more than once count once; a null prediction counts as 'unknown'.
    """
    line = ["file_key", "line_no"]
    log = read_table(spark, tables, "inference_log").select(
        *line, "request_id", "model_version",
        F.coalesce("predicted_category", F.lit(params.UNKNOWN_LABEL)).alias("prediction")).dropDuplicates(line)
    scores = (read_table(spark, tables, "prediction_scores").where(F.col("score").isNotNull() & ~F.isnan("score"))
              .select(*line, "score").dropDuplicates(line))
    return review_outcomes(log.join(scores, line).join(_true_labels(spark, tables), "request_id"))
