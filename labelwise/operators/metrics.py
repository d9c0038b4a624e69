"""Classification metrics from confusion counts.

Scored rows are reduced once to counts per (group, true label, predicted
label).  Everything else (per-class precision, recall and F1, accuracy, macro
and weighted F1, slices) is arithmetic on that small table, so the only shuffle
over raw rows is one partial aggregation.

Classes are the union of true and predicted labels within each group; a zero
denominator gives 0.  Sample weights play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.params import UNKNOWN_LABEL


def confusion_counts(scored: DataFrame, groups: list[str], label: str = "category",
                     prediction: str = "prediction", unknown: str = UNKNOWN_LABEL) -> DataFrame:
    """Rows per group, true label and predicted label; a null prediction counts as ``unknown``."""
    return (scored.select(*groups, F.col(label).alias("category"),
                          F.coalesce(F.col(prediction), F.lit(unknown)).alias("prediction"))
            .groupBy(*groups, "category", "prediction").agg(F.count(F.lit(1)).alias("rows")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class(confusion: DataFrame, groups: list[str]) -> DataFrame:
    """support, predicted, tp, precision, recall and f1 per group and class."""
    rows = F.col("rows")
    hit = F.when(F.col("category") == F.col("prediction"), rows).otherwise(F.lit(0))
    sides = F.array(
        F.struct(F.col("category").alias("class"), rows.alias("support"),
                 F.lit(0).cast("bigint").alias("predicted"), hit.cast("bigint").alias("tp")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).cast("bigint").alias("support"),
                 rows.alias("predicted"), F.lit(0).cast("bigint").alias("tp")))
    exploded = confusion.select(*groups, F.explode(sides).alias("s")).select(*groups, "s.*")
    counts = exploded.groupBy(*groups, "class").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
        F.sum("tp").alias("tp"))
    return counts.select(
        *groups, "class",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("tp").cast("bigint").alias("tp"))


def summary(confusion: DataFrame, groups: list[str]) -> DataFrame:
    """rows, correct, accuracy, classes, f1_macro and f1_weighted per group."""
    classes = per_class(confusion, groups)
    return classes.groupBy(*groups).agg(
        F.sum("support").cast("bigint").alias("rows"),
        F.sum("tp").cast("bigint").alias("correct"),
        _ratio(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.count(F.lit(1)).alias("classes"),
        F.avg("f1").alias("f1_macro"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1_weighted"))


SLICES = ("golden", "feedback")


def slice_summary(scored: DataFrame, groups: list[str], source: str = "source",
                  label: str = "category", prediction: str = "prediction") -> DataFrame:
    """Accuracy and weighted F1 overall and per source slice ('golden', 'feedback').

    Confusion counts are taken per source first; the slice copies are made on
    that small table.  Empty slices are absent.
    """
    if source not in scored.columns:
        conf = confusion_counts(scored, groups, label, prediction)
        return summary(conf.withColumn("slice", F.lit("overall")), groups + ["slice"]).select(
            *groups, "slice", "rows", "accuracy", "f1_weighted")
    conf = confusion_counts(scored, groups + [source], label, prediction)
    named = F.when(F.col(source).isin(*SLICES), F.col(source))
    slices = F.filter(F.array(F.lit("overall"), named), lambda x: x.isNotNull())
    exploded = conf.withColumn("slice", F.explode(slices)).drop(source)
    merged = exploded.groupBy(*groups, "slice", "category", "prediction").agg(
        F.sum("rows").alias("rows"))
    return summary(merged, groups + ["slice"]).select(*groups, "slice", "rows", "accuracy",
                                                      "f1_weighted")
