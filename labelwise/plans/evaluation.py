"""Evaluation jobs over scored examples: metrics per model version, slices, the
registration gate and the champion-challenger decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise import params
from labelwise.operators import metrics as M
from labelwise.session import fresh_dir
from labelwise.sources.reports import append_report, read_report
from labelwise.tables import read_table

VERSION = ["model_version"]


def _scored(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "scored_examples")


def scored_summary(scored: DataFrame, groups: list[str] = VERSION) -> DataFrame:
    return M.summary(M.confusion_counts(scored, groups), groups)


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Scored rows per model version, true label and predicted label."""
    return M.confusion_counts(_scored(spark, tables), VERSION)


def accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, correct rows and accuracy per model version."""
    return scored_summary(_scored(spark, tables)).select("model_version", "rows", "correct", "accuracy")


def f1_macro(spark: SparkSession, tables: str) -> DataFrame:
    """Number of classes and the plain mean of per-class F1, per model version."""
    return scored_summary(_scored(spark, tables)).select("model_version", "classes", "f1_macro")


def f1_weighted(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class F1 weighted by true-class support, per model version."""
    return scored_summary(_scored(spark, tables)).select("model_version", "f1_weighted")


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall, F1, support and predicted count per model version and class."""
    return M.per_class(confusion_counts(spark, tables), VERSION).select(
        "model_version", "class", "precision", "recall", "f1", "support", "predicted")


def slice_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 overall and for golden and feedback rows, per model version."""
    return M.slice_summary(_scored(spark, tables), VERSION)


def compare_by_class(scored: DataFrame, base: str, candidate: str) -> DataFrame:
    """Per-class F1 of two model versions on the same rows, and the change."""
    classes = M.per_class(M.confusion_counts(scored.where(
        F.col("model_version").isin(base, candidate)), VERSION), VERSION)
    b = classes.where(F.col("model_version") == base).select(
        "class", F.col("f1").alias("f1_base"), F.col("support").alias("s_base"))
    c = classes.where(F.col("model_version") == candidate).select(
        "class", F.col("f1").alias("f1_cand"), F.col("support").alias("s_cand"))
    joined = b.join(c, "class", "full")
    f1b = F.coalesce("f1_base", F.lit(0.0))
    f1c = F.coalesce("f1_cand", F.lit(0.0))
    return joined.select("class", F.greatest(F.coalesce("s_base", F.lit(0)),
                                             F.coalesce("s_cand", F.lit(0))).cast("bigint").alias("support"),
                         f1b.alias("f1_base"), f1c.alias("f1_cand"), (f1c - f1b).alias("delta"))


def model_comparison_by_class(spark: SparkSession, tables: str,
                              base: str = params.CHAMPION_VERSION,
                              candidate: str = params.CHALLENGER_VERSION) -> DataFrame:
    """Class-by-class F1 of the baseline and candidate versions and the change."""
    return compare_by_class(_scored(spark, tables), base, candidate)


def gate(summary: DataFrame, floor: float = params.QUALITY_FLOOR) -> DataFrame:
    """'Staging' when weighted F1 reaches the floor (a floor of 0 is honoured), else not registered."""
    return summary.select(
        "model_version", "accuracy", "f1_weighted",
        F.when(F.col("f1_weighted") >= F.lit(float(floor)), F.lit("Staging"))
        .otherwise(F.lit("not_registered")).alias("decision"))


def quality_gate(spark: SparkSession, tables: str, floor: float = params.QUALITY_FLOOR) -> DataFrame:
    """Registration decision per model version from its weighted F1 on the test rows."""
    return gate(scored_summary(_scored(spark, tables)), floor)


def champion_challenger_decision(scored: DataFrame, champion: str, challenger: str,
                                 margin: float = 0.0,
                                 stored_champion_f1: float | None = None) -> DataFrame:
    """Two rows: the champion and the challenger with macro F1 on the same rows and new stages.

    The challenger is promoted when the champion has no score or the challenger's
    macro F1 is at least the champion's plus ``margin``; ties promote.  When the
    champion cannot be rescored, ``stored_champion_f1`` (its score at
    registration) stands in for it.
    """
    scores = scored_summary(scored.where(F.col("model_version").isin(champion, challenger)))
    roles = scored.sparkSession.createDataFrame(
        [(champion, "champion"), (challenger, "challenger")], "model_version string, role string")
    table = roles.join(scores.select("model_version", "f1_macro"), "model_version", "left")
    if stored_champion_f1 is not None:
        table = table.withColumn("f1_macro", F.when(
            F.col("role") == "champion", F.lit(float(stored_champion_f1))).otherwise(F.col("f1_macro")))
    everything = Window.partitionBy()
    champ = F.max(F.when(F.col("role") == "champion", F.col("f1_macro"))).over(everything)
    chall = F.max(F.when(F.col("role") == "challenger", F.col("f1_macro"))).over(everything)
    promoted = champ.isNull() | (F.coalesce(chall, F.lit(float("-inf"))) >= champ + F.lit(float(margin)))
    stage = (F.when(F.col("role") == "challenger",
                    F.when(promoted, F.lit("Production")).otherwise(F.lit("Staging")))
             .otherwise(F.when(promoted, F.lit("Archived")).otherwise(F.lit("Production"))))
    return table.select("model_version", "role", "f1_macro", stage.alias("new_stage"))


def champion_challenger(spark: SparkSession, tables: str, champion: str = params.CHAMPION_VERSION,
                        challenger: str = params.CHALLENGER_VERSION, margin: float = 0.0) -> DataFrame:
    """Promote the challenger when its macro F1 at least matches the champion's plus a margin."""
    return champion_challenger_decision(_scored(spark, tables), champion, challenger, margin)


def report_write(spark: SparkSession, tables: str, out_dir: str | None = None,
                 data_version: str = params.DATA_VERSION, parent_run: str = params.PARENT_RUN) -> DataFrame:
    """Store the monitoring summary and the evaluation slices; return the slices read back."""
    from labelwise.plans import monitoring

    root = out_dir or fresh_dir(spark, "reports")
    monitoring.monitor_report(spark, tables, out_dir=f"{root}/monitor")
    slices = slice_metrics(spark, tables)
    keys = {"data_version": data_version, "parent_run": parent_run}
    append_report(slices, f"{root}/evaluation", keys)
    back = read_report(spark, f"{root}/evaluation", keys,
                       schema="model_version string, slice string, rows long, accuracy double, "
                              "f1_weighted double")
    return back.select("data_version", "parent_run", "model_version", "slice", "rows", "accuracy",
                       "f1_weighted")


def confused_label_pairs(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """Per model version, the ``top`` most frequent (true, predicted) pairs among mistakes.

    Ranked on the confusion counts (one row per label pair), by rows descending,
    then true and predicted label; a null prediction counts as 'unknown'.
    """
    conf = M.confusion_counts(_scored(spark, tables), VERSION).where(
        F.col("category") != F.col("prediction"))
    order = Window.partitionBy("model_version").orderBy(
        F.col("rows").desc(), F.col("category").asc(), F.col("prediction").asc())
    ranked = conf.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("model_version", "rank", "category", "prediction", "rows")
