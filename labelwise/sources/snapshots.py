"""Versioned training-set snapshots with a 'latest' pointer.

Layout under a snapshot root::

    versions/<version>/<attempt>/split=train/*.parquet
    versions/<version>/<attempt>/split=test/*.parquet
    _commits/*.json        one commit per write: version and attempt

Every write goes to a fresh attempt folder, so a failed write never touches
data that readers see.  Only after the data job succeeds is one commit appended,
naming the version and its new attempt.  'latest' is the version of the newest
commit.  Readers follow the newest commit of a version, so rewriting a version
replaces it for every reader, and nothing written earlier is deleted.  Commits are
numbered, so writers on machines with different clocks agree on their order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.sources.commits import CommitLog

LATEST = "latest"


class SnapshotNotFound(LookupError):
    """No committed version matches the request."""


def resolve_version(run_id: str | None = None, label: str | None = None,
                    started_at: dt.datetime | None = None) -> str:
    """The version name: the run id when given, else a label, else 'vYYYYMMDD-HHMMSS'."""
    if run_id:
        return run_id
    if label:
        return label
    if started_at is None:
        raise ValueError("a run id, a label or a start time is needed to name a version")
    return started_at.strftime("v%Y%m%d-%H%M%S")


def write_snapshot(df: DataFrame, root: str, version: str, split_col: str = "split") -> str:
    """Write ``df`` as ``version`` partitioned by split, then commit the pointers.

    Returns the attempt folder.  Reads through 'latest' or the version name see
    the new rows only after this returns.
    """
    attempt = uuid.uuid4().hex
    path = f"{root.rstrip('/')}/versions/{version}/{attempt}"
    df.write.partitionBy(split_col).parquet(path)
    CommitLog(df.sparkSession, root).append({"version": version, "attempt": attempt})
    return path


def _find(log: CommitLog, root: str, selector: str) -> dict:
    """The commit that a selector names: an exact version, 'latest', or the greatest with a prefix."""
    found = log.newest() if selector == LATEST else log.newest(version=selector)
    if found is None:
        matching = {e["version"] for e in log.newest_first() if e["version"].startswith(selector)}
        found = log.newest(version=max(matching)) if matching else None
    if found is None:
        raise SnapshotNotFound(f"no snapshot version matches {selector!r} under {root}")
    return found


def read_snapshot(spark: SparkSession, root: str, selector: str = LATEST,
                  split_col: str = "split") -> DataFrame:
    """Rows of the selected version, with a ``version`` column holding its name."""
    found = _find(CommitLog(spark, root), root, selector)
    version = found["version"]
    df = spark.read.parquet(f"{root.rstrip('/')}/versions/{version}/{found['attempt']}")
    rest = [c for c in df.columns if c != split_col]
    return df.select(F.lit(version).alias("version"), split_col, *rest)
