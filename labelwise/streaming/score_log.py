"""Score arriving requests and append them to the prediction log.

Answered requests landing as files are scored with a saved model and written
to the prediction log in daily folders.  The file sink and its checkpoint make
each row land exactly once across restarts; a trigger with no new files writes
nothing.  The default trigger flushes every 60 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelwise import params
from labelwise.functions.time import utc_date
from labelwise.operators.model import load_model, predict
from labelwise.sources.logs import JSON_WRITE_OPTIONS
from labelwise.streaming.common import TRAFFIC_SCHEMA, with_trigger

OUTPUT_SCHEMA = ("seq bigint, request_id string, timestamp timestamp, model_name string, "
                 "model_version string, input_text string, predicted_category string")


def start_score_log(spark: SparkSession, source_dir: str, model_dir: str, log_root: str,
                    checkpoint: str, model_name: str = params.MODEL_NAME,
                    model_version: str = "6", available_now: bool = False,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    model, _ = load_model(model_dir)
    reader = spark.readStream.schema(TRAFFIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source_dir).where(F.col("status") == "OK")
    scored = predict(model, requests.select("seq", "request_id", "sent_at", "text"))
    rows = scored.select(
        "seq", F.coalesce(F.col("request_id"), F.expr("uuid()")).alias("request_id"),
        F.col("sent_at").alias("timestamp"), F.lit(model_name).alias("model_name"),
        F.lit(model_version).alias("model_version"), F.col("text").alias("input_text"),
        F.col("prediction").alias("predicted_category"),
        F.date_format(utc_date(F.col("sent_at")), "yyyy-MM-dd").alias("log_date"))
    writer = (rows.writeStream.format("json").options(**JSON_WRITE_OPTIONS)
              .partitionBy("log_date").option("path", log_root)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, available_now).start()


def read_score_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The log rows the stream committed (uncommitted files are ignored)."""
    df = spark.read.schema(OUTPUT_SCHEMA + ", log_date string").json(log_root)
    return df.select("seq", "request_id", "timestamp", "model_name", "model_version", "input_text",
                     "predicted_category", "log_date")
