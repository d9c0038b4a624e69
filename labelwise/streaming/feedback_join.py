"""Join the prediction stream with the correction stream as both arrive.

A correction pairs with the predictions of its request made up to 15 days
before it was received.  Both sides carry event-time watermarks and the join
has a time-range condition, so Spark keeps only state that can still match and
drops the rest.  The delays are the 15 days plus 10 for rows that arrive late.  The file sink and checkpoint give exactly-once output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelwise.operators.feedback import normalize_corrections
from labelwise.sources.logs import JSON_WRITE_OPTIONS
from labelwise.streaming.common import CORRECTION_SCHEMA, LOG_SCHEMA, with_trigger

PAIR_COLUMNS = ["request_id", "input_text", "predicted_category", "true_category", "file_key",
                "line_no", "corr_batch_key", "corr_line_no", "timestamp", "received_at"]
PAIR_SCHEMA = ("request_id string, input_text string, predicted_category string, "
               "true_category string, file_key string, line_no int, corr_batch_key string, "
               "corr_line_no int, timestamp timestamp, received_at timestamp")


def start_feedback_join(spark: SparkSession, log_dir: str, corrections_dir: str, out_dir: str,
                        checkpoint: str, bound: dt.timedelta = dt.timedelta(days=15),
                        log_delay: str = "25 days", correction_delay: str = "25 days",
                        available_now: bool = False) -> StreamingQuery:
    log = (spark.readStream.schema(LOG_SCHEMA).parquet(log_dir)
           .where(F.col("timestamp").isNotNull() & F.col("request_id").isNotNull())
           .select("request_id", "input_text", "predicted_category", "file_key", "line_no",
                   "timestamp")
           .withWatermark("timestamp", log_delay))
    corr = (normalize_corrections(spark.readStream.schema(CORRECTION_SCHEMA).parquet(corrections_dir))
            .where(F.col("request_id").isNotNull())
            .select(F.col("request_id").alias("c_request_id"), "true_category",
                    F.col("batch_key").alias("corr_batch_key"), F.col("line_no").alias("corr_line_no"),
                    "received_at")
            .withWatermark("received_at", correction_delay))
    seconds = int(bound.total_seconds())
    condition = ((log["request_id"] == corr["c_request_id"])
                 & (corr["received_at"] >= log["timestamp"])
                 & (corr["received_at"] <= log["timestamp"] + F.expr(f"INTERVAL {seconds} SECONDS")))
    pairs = log.join(corr, condition, "inner").select(*PAIR_COLUMNS)
    writer = (pairs.writeStream.format("json").options(**JSON_WRITE_OPTIONS)
              .option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, available_now).start()


def read_feedback_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PAIR_SCHEMA).json(out_dir).select(*PAIR_COLUMNS)
