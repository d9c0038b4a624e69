"""Ingest correction batches continuously with the batch job's validation.

Every trigger validates the batches that arrived (all lines of a batch land
together) and writes accepted rows and rejected batch keys to a folder named by
the trigger id.  A trigger replayed after a restart finds its folder already
committed and writes nothing; one whose write broke off is written again.  So no row
is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labelwise.plans.logs import INGESTED_SCHEMA, validate_batches
from labelwise.session import finished_folders, write_once
from labelwise.sources.logs import JSON_WRITE_OPTIONS
from labelwise.streaming.common import CORRECTION_SCHEMA, with_trigger


def start_corrections_stream(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                             available_now: bool = False,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(CORRECTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    batches = reader.parquet(source_dir)

    def write_trigger(df: DataFrame, trigger_id: int) -> None:
        accepted_dir = f"{out_root}/accepted/trigger={trigger_id}"
        rejected_dir = f"{out_root}/rejected/trigger={trigger_id}"
        accepted, rejected = validate_batches(df)
        write_once(df.sparkSession, rejected_dir, rejected.write.options(**JSON_WRITE_OPTIONS).json)
        write_once(df.sparkSession, accepted_dir, accepted.write.options(**JSON_WRITE_OPTIONS).json)

    writer = batches.writeStream.foreachBatch(write_trigger).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def read_corrections_stream(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and rejected batches written by all triggers so far."""
    def written(kind: str, schema: str) -> DataFrame:
        folders = finished_folders(spark, f"{out_root}/{kind}/trigger=*/attempt=*")
        return spark.read.schema(schema).json(folders) if folders else spark.createDataFrame([], schema)

    return written("accepted", INGESTED_SCHEMA), written("rejected", "batch_key string, invalid_rows long")

