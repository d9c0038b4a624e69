"""The prediction log and correction batches as JSON lines in daily folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.session import finished_folders, path_exists, write_once
from labelwise.tables import LOG_SCHEMA

PREDICTION_LOG_SCHEMA = ("request_id string, timestamp timestamp, model_name string, "
                         "model_version string, input_text string, predicted_category string")
_EXTRA_TYPES = {"seq": "bigint", "file_key": "string", "line_no": "int"}
_DATE_FOLDER = r"(\d{4}-\d{2}-\d{2})/[^/]+$"

#: Size of the lines that a compacted log file should hold.
COMPACT_FILE_BYTES = 256 << 20

# Write times with all six fraction digits; Spark's default keeps milliseconds.
JSON_WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: For logs that are kept: compressed lines take a fraction of the disk.
COMPRESSED_WRITE_OPTIONS = {**JSON_WRITE_OPTIONS, "compression": "gzip"}
#: Bytes of lines in a byte of a compressed log file, roughly.
LINES_PER_COMPRESSED = 5


def line_bytes() -> Column:
    """About how many bytes of lines a listed file (path, length) holds; one task reads a whole compressed file."""
    return F.col("length") * F.when(F.col("path").endswith(".gz"), LINES_PER_COMPRESSED).otherwise(1)


def append_prediction_log(rows: DataFrame, root: str, date_col: str = "log_date") -> None:
    """Append log rows as JSON lines, one folder per day; appending twice doubles the log."""
    rows.write.options(**JSON_WRITE_OPTIONS).mode("append").partitionBy(date_col).json(root)


def scan_prediction_log(spark: SparkSession, root: str, pattern: str = "*.json",
                        extra_columns: list[str] | None = None) -> DataFrame:
    """Read every log file below ``root`` at any depth under the declared schema.

    ``pattern`` selects file names (other files are ignored); the day comes from
    the nearest folder named like a date.  Fields a file lacks read as null, and
    an empty folder gives zero rows with this schema.
    """
    schema = PREDICTION_LOG_SCHEMA
    for col in extra_columns or []:
        schema += f", {col} {_EXTRA_TYPES.get(col, 'string')}"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema + ", log_date string")
    df = (spark.read.schema(schema)
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", pattern)
          .json(root))
    log_date = F.regexp_extract(F.col("_metadata.file_path"), _DATE_FOLDER, 1)
    return df.withColumn("log_date", F.nullif(log_date, F.lit("")))


def compact_prediction_log(spark: SparkSession, root: str, out: str, file_bytes: int = COMPACT_FILE_BYTES) -> DataFrame:
    """Merge the small files of a log's ``log_date=`` folders into few larger ones below ``out``.

    A line is known by its file_key and line_no; one that was delivered several times is
    kept once.  Each day gets compressed files of about ``file_bytes`` of lines, and never more
    files than it had.  The old files stay.  ``out`` counts only once all of it is written: a run after a
    crash starts afresh, and a run after a finished one returns what that one wrote.
    """
    def write(target: str) -> None:
        # One row per day, from the file listing alone.
        days = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json*").load(root)
                .groupBy(F.col("log_date").cast("string").alias("log_date"))
                .agg(F.least(F.count(F.lit(1)), F.greatest(F.ceil(F.sum(line_bytes()) / file_bytes), F.lit(1))).alias("files")))
        lines = spark.read.schema(LOG_SCHEMA).option("pathGlobFilter", "*.json*").json(root)
        # Copies of a line meet in one part of their day, so a single shuffle serves both steps.
        parts = lines.join(F.broadcast(days), "log_date").withColumn(
            "part", F.pmod(F.xxhash64("file_key", "line_no"), F.col("files")))
        (parts.repartition("log_date", "part").dropDuplicates(["log_date", "part", "file_key", "line_no"])
         .select(*lines.columns).write.options(**COMPRESSED_WRITE_OPTIONS).partitionBy("log_date").json(target))

    write_once(spark, out, write)
    done = finished_folders(spark, f"{out}/attempt=*")[0]
    columns = [field.split()[0] for field in LOG_SCHEMA.split(", ")]
    return spark.read.schema(LOG_SCHEMA).json(done).select(*columns)


def append_json_by_day(rows: DataFrame, root: str, day_col: str) -> None:
    rows.write.options(**JSON_WRITE_OPTIONS).mode("append").partitionBy(day_col).json(root)
