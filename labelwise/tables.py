"""Access to the warehouse folder: one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwise.session import path_exists, use_utc

#: Columns of the two logs that a running classifier fills.
CORRECTION_SCHEMA = ("batch_key string, line_no int, received_at timestamp, request_id string, "
                     "text string, category string, corrected_category string, model_version string")
LOG_SCHEMA = ("request_id string, timestamp timestamp, model_name string, model_version string, "
              "input_text string, predicted_category string, log_date string, file_key string, "
              "line_no int")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet scans prune columns and push filters down, so callers simply select
    and filter what they need.  The tables hold UTC instants, so the session
    is pinned to UTC, which is how the jobs render and bucket times.
    """
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_log_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Like ``read_table``, but a table that does not exist yet is an empty one.

    A new deployment has neither predictions nor corrections.  ``schema`` names the
    columns that its jobs use.
    """
    if path_exists(spark, f"{root.rstrip('/')}/{name}.parquet"):
        return read_table(spark, root, name)
    return spark.createDataFrame([], schema)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` when it has fewer partitions than the cluster has cores.

    CPU-heavy row work (JSON parsing, regular expressions) on a table stored as
    a few large row groups would otherwise run on a few tasks.  Tables already
    split across many files are returned unchanged, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
