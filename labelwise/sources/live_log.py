"""A prediction log that can be compacted while it is written and read.

Layout under a log's root::

    incoming/log_date=.../**/*.json     files as the scoring service flushes them
    merged/<attempt>/log_date=.../*.json.gz
    replaced/<attempt>/*.parquet        the files that an attempt replaces
    _commits/*.json                     one commit per finished compaction

A file is live when it is an incoming file, or part of a committed attempt, and no
committed attempt replaces it.  So writers just add files; they need no coordination.
A reader lists the live files once and reads those.  An attempt counts in one step, with
its commit, and what a crashed one leaves behind is never read.

Compaction deletes nothing.  Replaced files can be removed once no reader that began
before the compaction still runs; ``replaced_files`` lists them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.session import path_exists
from labelwise.sources.commits import CommitLog
from labelwise.sources.logs import COMPACT_FILE_BYTES, COMPRESSED_WRITE_OPTIONS, line_bytes
from labelwise.tables import LOG_SCHEMA

_FILES = "path string, length long, log_date string"
_DAY = r"/log_date=([^/]+)/"


def replaced_files(spark: SparkSession, root: str) -> DataFrame:
    """Files (path) that finished compactions have replaced; no later reader needs them."""
    done = [f"{root}/replaced/{e['attempt']}" for e in CommitLog(spark, root).newest_first()]
    return spark.read.schema("path string").parquet(*done) if done else spark.createDataFrame([], "path string")


def live_files(spark: SparkSession, root: str) -> DataFrame:
    """The files (path, length, log_date) that hold the log now, from folder listings alone."""
    # Commits first: a compaction that ends in between leaves its old files in view.
    replaced = replaced_files(spark, root)
    folders = [f"{root}/merged/{e['attempt']}" for e in CommitLog(spark, root).newest_first()] + [f"{root}/incoming"]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], _FILES)
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json*").load(folders))
    return (found.select("path", "length", F.regexp_extract("path", _DAY, 1).alias("log_date"))
            .join(replaced, "path", "left_anti"))


def _lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The log lines of the listed files; their names go to the driver, as in any scan."""
    paths = [r["path"] for r in files.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], LOG_SCHEMA)
    columns = [field.split()[0] for field in LOG_SCHEMA.split(", ")]
    content = ", ".join(field for field in LOG_SCHEMA.split(", ") if not field.startswith("log_date"))
    lines = spark.read.schema(content).json(paths)
    return lines.withColumn("log_date", F.regexp_extract("_metadata.file_path", _DAY, 1)).select(*columns)


def read_live_log(spark: SparkSession, root: str) -> DataFrame:
    """Every line that has arrived, once; a line is known by its day, file_key and line_no.

    The files are fixed when this returns, so later files and compactions do not matter to it.
    """
    return _lines(spark, live_files(spark, root)).dropDuplicates(["log_date", "file_key", "line_no"])


def compact_live_log(spark: SparkSession, root: str, file_bytes: int = COMPACT_FILE_BYTES) -> bool:
    """Merge the files of each day that has more of them than its size needs.

    Returns whether the log changed.  If another compaction ended meanwhile, that one counts
    and this one has no effect.
    """
    log, attempt = CommitLog(spark, root), uuid.uuid4().hex
    seen = log.last()
    files = live_files(spark, root)
    need = F.greatest(F.ceil(F.sum(line_bytes()) / file_bytes), F.lit(1))
    days = files.groupBy("log_date").agg(F.count(F.lit(1)).alias("held"), need.alias("parts")).where("held > parts")
    chosen = f"{root}/replaced/{attempt}"
    files.join(days, "log_date").select("path", "log_date", "parts").write.parquet(chosen)
    replaced = spark.read.schema("path string, log_date string, parts long").parquet(chosen)
    if replaced.isEmpty():
        return False
    lines = _lines(spark, replaced)
    # Copies of a line meet in one part of their day, so a single shuffle serves both steps.
    parts = lines.join(F.broadcast(replaced.select("log_date", "parts").distinct()), "log_date").withColumn(
        "part", F.pmod(F.xxhash64("file_key", "line_no"), F.col("parts")))
    (parts.repartition("log_date", "part").dropDuplicates(["log_date", "part", "file_key", "line_no"])
     .select(*lines.columns).write.options(**COMPRESSED_WRITE_OPTIONS).partitionBy("log_date").json(f"{root}/merged/{attempt}"))
    return log.append(lambda: {"attempt": attempt} if log.last() == seen else None) is not None


def daily_log_size(log: DataFrame) -> DataFrame:
    """Lines, distinct request ids and characters of the request texts, per day of the log."""
    return log.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("request_id").alias("requests"),
        F.sum(F.coalesce(F.char_length("input_text"), F.lit(0))).cast("bigint").alias("characters"))
