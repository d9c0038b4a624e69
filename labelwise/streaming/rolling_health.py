"""Input quality and label shares of the last 24 hours of captured traffic, for every hour.

Each trigger reduces its own lines to counts per UTC hour of event time and label, and writes
those.  The stream keeps no state between triggers, so nothing grows while it runs, and a line
that arrives very late just adds to its hour.  Readers add the hours up to overlapping windows.
A trigger that is repeated after a crash finds its counts already written, or writes them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelwise.functions.time import parse_iso
from labelwise.operators.capture import parse_capture
from labelwise.params import LOOKBACK_HOURS, UNKNOWN_LABEL
from labelwise.session import finished_folders, write_once
from labelwise.streaming.common import CAPTURE_SCHEMA, with_trigger

COUNTS = ("rows", "empty", "short", "length_sum", "unknown")
HOURLY_SCHEMA = "hour timestamp, pred_label string, " + ", ".join(f"{c} long" for c in COUNTS)


def hourly_counts(parsed: DataFrame) -> DataFrame:
    """Counts per hour and label of parsed capture lines; those without a readable time are left out."""
    hour = F.date_trunc("hour", parse_iso(F.nullif(F.col("event_time"), F.lit(""))))
    length = F.col("text_len")
    return (parsed.withColumn("hour", hour).where(F.col("hour").isNotNull()).groupBy("hour", "pred_label")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(length == 0).alias("empty"), F.count_if(length < 5).alias("short"),
                 F.sum(length.cast("long")).alias("length_sum"), F.count_if(F.col("pred_label") == UNKNOWN_LABEL).alias("unknown")))


def start_rolling_health(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                         available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_trigger(lines: DataFrame, trigger_id: int) -> None:
        write_once(lines.sparkSession, f"{out_root}/trigger={trigger_id}", hourly_counts(lines).write.parquet)

    writer = (parse_capture(reader.parquet(source_dir)).writeStream.foreachBatch(write_trigger)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start()


def read_rolling_health(spark: SparkSession, out_root: str, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """One row per window of ``hours`` hours that holds traffic, by its first hour."""
    done = {folder.rsplit("/", 1)[0]: folder for folder in finished_folders(spark, f"{out_root}/trigger=*/attempt=*")}
    counts = spark.read.schema(HOURLY_SCHEMA).parquet(*done.values()) if done else spark.createDataFrame([], HOURLY_SCHEMA)
    sums = [F.sum(c).alias(c) for c in COUNTS]
    hourly = counts.groupBy("hour", "pred_label").agg(*sums)
    starts = F.sequence(F.col("hour") - F.make_dt_interval(hours=F.lit(hours - 1)), F.col("hour"), F.make_dt_interval(hours=F.lit(1)))
    labels = hourly.withColumn("window_start", F.explode(starts)).groupBy("window_start", "pred_label").agg(*sums)
    windows = labels.groupBy("window_start").agg(*sums, F.map_from_entries(F.collect_list(F.struct("pred_label", F.col("rows").alias("n")))).alias("labels"))
    n = F.col("rows")
    return windows.select("window_start", n.alias("n"), (F.col("empty") / n).alias("empty_ratio"), (F.col("short") / n).alias("short_ratio"),
                          (F.col("length_sum") / n).alias("mean_len"), (F.col("unknown") / n).alias("unknown_ratio"),
                          F.transform_values("labels", lambda _, rows: rows / n).alias("pred_class_share"))
