"""Running sums over many values without bringing them together in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwise.session import checkpoint_root


def running_sums(rows: DataFrame, by: list[str], value: str, sums: list[str]) -> DataFrame:
    """``rows`` with ``<c>_upto`` and ``<c>_total`` for each column c of ``sums``, and ``next_<value>``.

    Within a group of ``by``, rows are ordered by ``value``, which must be unique there.  The
    rows are dealt to tasks by ranges of values.  Each range is summed up on its own, and a
    table with one row per range and group adds what comes before it.
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(*by, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = ranged.groupBy(*by, "_range").agg(F.min(value).alias("_first"), *(F.sum(c).alias(f"_{c}") for c in sums))
    order = Window.partitionBy(*by).orderBy("_range")
    before, group = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*by)
    ranges = ranges.select(*(F.col(c).alias(f"_by_{c}") for c in by), F.col("_range").alias("_of"), F.lead("_first").over(order).alias("_after"),
                           *(F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in sums),
                           *(F.sum(f"_{c}").over(group).alias(f"{c}_total") for c in sums))
    inside = Window.partitionBy(*by, "_range").orderBy(value)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumns({f"_inside_{c}": F.sum(c).over(upto) for c in sums} | {"_next": F.lead(value).over(inside)})
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by), F.col("_range") == F.col("_of"))
    return placed.join(ranges, same).select(
        *rows.columns, F.coalesce("_next", "_after").alias(f"next_{value}"),
        *((F.col(f"_before_{c}") + F.col(f"_inside_{c}")).alias(f"{c}_upto") for c in sums), *(f"{c}_total" for c in sums))
