"""Append-only stores for metric rows and keyed reports.

Every write is an attempt of its own, and counts once a numbered commit names it.
Readers take, per key, the rows of the newest commit.  Rewriting a key therefore
replaces it for readers without deleting anything an earlier run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.session import path_exists
from labelwise.sources.commits import CommitLog
from labelwise.sources.logs import JSON_WRITE_OPTIONS


def append_report(df: DataFrame, root: str, keys: dict[str, object]) -> int:
    """Append ``df`` under the given key values; returns the commit number."""
    attempt, names = uuid.uuid4().hex, {k: str(v) for k, v in keys.items()}
    out = df.withColumns({k: F.lit(v) for k, v in names.items()} | {"_attempt": F.lit(attempt)})
    out.write.options(**JSON_WRITE_OPTIONS).mode("append").partitionBy(*keys).json(root)
    return CommitLog(df.sparkSession, root).append({"keys": names, "attempt": attempt})


def read_report(spark: SparkSession, root: str, keys: dict[str, object],
                schema: str | None = None) -> DataFrame:
    """Rows of the newest commit for the given key values (all key columns kept)."""
    if not path_exists(spark, root):
        raise FileNotFoundError(root)
    reader, names = spark.read, {k: str(v) for k, v in keys.items()}
    if schema:
        reader = reader.schema(schema + ", _attempt string, " + ", ".join(f"{k} string" for k in keys))
    df = reader.json(root)
    for name, value in names.items():
        df = df.where(F.col(name).cast("string") == value)
    newest = CommitLog(spark, root).newest(keys=names) or {"attempt": None}
    return df.where(F.col("_attempt") == F.lit(newest["attempt"])).drop("_attempt")


def append_metrics(df: DataFrame, root: str, run_id: str) -> DataFrame:
    """Append metric rows under a run id and return exactly the rows appended, read back.

    A repeated run appends a new commit, and readers take the newest one of each run.
    """
    attempt = uuid.uuid4().hex
    (df.withColumns({"run_id": F.lit(run_id), "attempt": F.lit(attempt)})
     .write.mode("append").partitionBy("run_id", "attempt").parquet(root))
    CommitLog(df.sparkSession, root).append({"run_id": run_id, "attempt": attempt})
    return read_metrics(df.sparkSession, root, run_id)


def read_metrics(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Metric rows of the newest commit of a run."""
    newest = CommitLog(spark, root).newest(run_id=run_id) or {"attempt": None}
    rows = spark.read.parquet(root)
    return (rows.where((F.col("run_id") == run_id) & (F.col("attempt") == F.lit(newest["attempt"])))
            .drop("run_id", "attempt"))
