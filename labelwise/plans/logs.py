"""Jobs over the prediction log and correction batches: quality, labels, ingest, raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise import params
from labelwise.functions.text import is_blank
from labelwise.functions.time import utc_date
from labelwise.operators import feedback as fb
from labelwise.operators.joins import bounded_broadcast
from labelwise.session import fresh_dir, use_utc, write_once
from labelwise.sources.csv import read_csv, write_csv
from labelwise.sources.logs import append_json_by_day
from labelwise.tables import read_table

GOLDEN_SCHEMA = "example_id bigint, split string, text string, category string"
INGESTED_SCHEMA = ("batch_key string, line_no int, request_id string, text string, category string, "
                   "model_version string, ingested_at timestamp")


def _log(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "inference_log")


def log_quality(log: DataFrame) -> DataFrame:
    """Per log folder day: repeated, undated, late, blank and unlabelled lines.

    Lines are first counted per (day, file, line) with a partial aggregation, so
    repeated lines are measured without a distinct count over raw rows.
    """
    per_line = log.groupBy("log_date", "file_key", "line_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp").isNull()).alias("undated"),
        F.count_if(utc_date(F.col("timestamp")) < F.to_date("log_date")).alias("late"),
        F.count_if(is_blank(F.col("input_text"))).alias("blank_text"),
        F.count_if(F.col("predicted_category").isNull()).alias("null_prediction"),
        F.count_if(F.col("predicted_category") == params.UNKNOWN_LABEL).alias("unknown_prediction"))
    sums = ["rows", "undated", "late", "blank_text", "null_prediction", "unknown_prediction"]
    out = per_line.groupBy("log_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums], F.count(F.lit(1)).alias("_lines"))
    return out.select("log_date", "rows", (F.col("rows") - F.col("_lines")).alias("repeated_lines"),
                      *sums[1:])


def log_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated, undated, late, blank and unlabelled lines per log folder day."""
    return log_quality(_log(spark, tables))


def daily_distinct_texts_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct request texts per UTC day."""
    return _log(spark, tables).groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("input_text", rsd).alias("distinct_texts"))


def unseen_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labels used in curated data, predictions and corrections that the catalogue lacks."""
    golden = read_table(spark, tables, "golden_examples").select(
        F.lit("golden").alias("source"), F.col("category").alias("label"))
    predicted = _log(spark, tables).where(F.col("predicted_category") != params.UNKNOWN_LABEL).select(
        F.lit("predictions").alias("source"), F.col("predicted_category").alias("label"))
    corrected = fb.normalize_corrections(read_table(spark, tables, "correction_batches")).select(
        F.lit("corrections").alias("source"), F.col("true_category").alias("label"))
    labels = golden.unionByName(predicted).unionByName(corrected).where(F.col("label").isNotNull())
    counts = labels.groupBy("source", "label").agg(F.count(F.lit(1)).alias("rows"))
    catalogue = read_table(spark, tables, "categories").select(F.col("category").alias("label"))
    return counts.join(bounded_broadcast(catalogue), "label", "left_anti").select("source", "label", "rows")


def correction_rates(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrected and wrong predictions per model version and UTC day of the prediction.

    Each log line is paired with the latest correction of its request; the log
    line carries its own timestamp and model version through the join.
    """
    latest = fb.latest_corrections(fb.normalize_corrections(corrections))
    pairs = log.select("request_id", "timestamp", "model_version", "predicted_category").join(
        latest.select("request_id", "true_category"), "request_id")
    pairs = pairs.where(F.col("true_category").isNotNull())
    wrong = ~F.col("predicted_category").eqNullSafe(F.col("true_category"))
    out = pairs.groupBy("model_version", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("corrected"), F.count_if(wrong).alias("wrong"))
    return out.withColumn("error_rate", F.col("wrong") / F.col("corrected"))


def correction_rate_by_version(spark: SparkSession, tables: str) -> DataFrame:
    """Online error rate per model version and day from the latest human corrections."""
    return correction_rates(_log(spark, tables), read_table(spark, tables, "correction_batches"))


def validate_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows of whole valid batches, and each rejected batch with its invalid-row count.

    A batch is valid when every row has a request id, text and category.  Batch
    verdicts come from one partial aggregation per batch, joined back.
    """
    invalid = (F.col("request_id").isNull() | F.col("text").isNull() | F.col("category").isNull())
    verdicts = batches.groupBy("batch_key").agg(F.count_if(invalid).alias("invalid_rows"))
    rejected = verdicts.where(F.col("invalid_rows") > 0)
    accepted = batches.join(rejected.select("batch_key"), "batch_key", "left_anti").select(
        "batch_key", "line_no", "request_id", "text", "category",
        F.coalesce(F.col("model_version"), F.lit("unknown")).alias("model_version"),
        F.col("received_at").alias("ingested_at"))
    return accepted, rejected


def rejected_correction_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Correction batches the ingest rejects, each once with its number of invalid rows."""
    return validate_batches(read_table(spark, tables, "correction_batches"))[1]


def ingest_corrections(batches: DataFrame, out_root: str) -> DataFrame:
    """Append accepted correction rows as JSON lines by ingest date; record rejected batches."""
    accepted, rejected = validate_batches(batches)
    append_json_by_day(
        accepted.withColumn("ingest_date", F.date_format(utc_date(F.col("ingested_at")), "yyyy-MM-dd")),
        f"{out_root}/accepted", "ingest_date")
    rejected.write.mode("append").json(f"{out_root}/rejected")
    spark = batches.sparkSession
    return spark.read.schema(INGESTED_SCHEMA).json(f"{out_root}/accepted").select(
        "batch_key", "line_no", "request_id", "text", "category", "model_version", "ingested_at")


def corrections_ingest(spark: SparkSession, tables: str, out_root: str | None = None) -> DataFrame:
    """Validate correction batches whole and append the accepted rows."""
    use_utc(spark)
    root = out_root or fresh_dir(spark, "corrections")
    return ingest_corrections(read_table(spark, tables, "correction_batches"), root)


def copy_to_raw_zone(golden: DataFrame, raw_root: str) -> DataFrame:
    """Write each split of the curated examples to ``<raw_root>/<split>`` unless that was done before.

    Returns split, rows and whether this run wrote the folder.  Rerunning writes nothing,
    but for splits whose earlier write did not finish.
    """
    spark = golden.sparkSession
    counts = {r["split"]: r["count"] for r in golden.groupBy("split").count().collect()}
    written = []
    for split, rows in sorted(counts.items(), key=lambda kv: str(kv[0])):
        target = f"{raw_root.rstrip('/')}/{split}"
        part = golden.where(F.col("split") == split)
        did_write = rows > 0 and write_once(spark, target, part.write.parquet)
        written.append((split, rows, did_write))
    return spark.createDataFrame(written, "split string, rows bigint, written boolean")


def cold_start_ingest(spark: SparkSession, tables: str, raw_root: str | None = None) -> DataFrame:
    """Copy the curated examples into the raw zone once, one folder per split."""
    root = raw_root or fresh_dir(spark, "raw-zone")
    return copy_to_raw_zone(read_table(spark, tables, "golden_examples"), root)


def golden_csv_roundtrip(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Export the curated examples as headered CSV and read them back under a declared schema."""
    path = out_dir or fresh_dir(spark, "golden-csv")
    golden = read_table(spark, tables, "golden_examples").select("example_id", "split", "text", "category")
    write_csv(golden, path)
    return read_csv(spark, path, GOLDEN_SCHEMA)


def read_baseline(spark: SparkSession, path: str, schema: str = "text string, category string") -> DataFrame:
    """Read the drift baseline by file extension: .csv, .parquet or .pq (any case)."""
    ext = path.rstrip("/").rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
    if ext == "csv":
        return read_csv(spark, path, schema)
    if ext in ("parquet", "pq"):
        return spark.read.parquet(path).select(*[f.split()[0] for f in schema.split(",")])
    raise ValueError(f"unsupported baseline extension {ext!r} for {path}; use .csv, .parquet or .pq")


def golden_label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Curated texts that carry more than one label: the copies keep-last dedup resolves.

    One row per such text: rows (all copies), labels (distinct non-null labels,
    sorted) and the label the refresh keeps (that of the last labelled row, train
    rows then test rows, by example id).
    """
    golden = read_table(spark, tables, "golden_examples").where(F.col("text").isNotNull())
    # The refresh drops unlabelled rows before keeping the last one, so only
    # labelled rows take part in the ordering.
    order = F.when(F.col("category").isNotNull(), F.struct(
        F.when(F.col("split") == "train", 0).otherwise(1), F.col("example_id")))
    per_text = golden.groupBy("text").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("category")).alias("labels"),
        F.max_by("category", order).alias("kept_label"))
    return per_text.where(F.size("labels") > 1)


def correction_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Requests whose corrections disagree: more than one distinct true label.

    One row per such request id: corrections (lines, repeats counted), labels
    (distinct non-null labels, sorted) and the label of the latest correction
    that carries one.
    """
    normalized = fb.normalize_corrections(read_table(spark, tables, "correction_batches")).where(
        F.col("request_id").isNotNull())
    latest = F.max_by("true_category", F.when(F.col("true_category").isNotNull(),
                                              F.struct("received_at", "batch_key", "line_no")))
    per_request = normalized.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("corrections"),
        F.sort_array(F.collect_set("true_category")).alias("labels"),
        latest.alias("latest_label"))
    return per_request.where(F.size("labels") > 1)


def model_traffic_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of the log: rows per model name and version, and their share of the day.

    Shows rollouts and shadow traffic; undated rows form a null day.
    """
    log = _log(spark, tables)
    counts = log.groupBy(utc_date(F.col("timestamp")).alias("day"), "model_name", "model_version").agg(
        F.count(F.lit(1)).alias("rows"))
    day_total = F.sum("rows").over(Window.partitionBy("day"))
    return counts.select("day", "model_name", "model_version", "rows", (F.col("rows") / day_total).alias("share"))


def label_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of the log: logged predictions, how many received any correction, and the share.

    A left join against the distinct corrected request ids: a prediction counts
    once however often it was corrected; null ids never match.
    """
    log = _log(spark, tables).select("request_id", utc_date(F.col("timestamp")).alias("day"))
    corrected_ids = read_table(spark, tables, "correction_batches").select("request_id").where(
        F.col("request_id").isNotNull())
    flagged = log.join(corrected_ids.distinct().withColumn("_c", F.lit(True)), "request_id", "left")
    out = flagged.groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col("_c")).alias("corrected"))
    return out.withColumn("coverage", F.col("corrected") / F.col("rows"))


def correction_latency(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Hours from a prediction to its first correction received at or after it, per model version.

    One value per dated log row with such a correction; then the row count and
    approximate p50, p90 and p99 per model version.  Log rows and corrections of a
    request are read once from the latest to the earliest, so repeated ids do not
    multiply.
    """
    log = _log(spark, tables).where(F.col("timestamp").isNotNull() & F.col("request_id").isNotNull()).select(
        "request_id", "file_key", "line_no", "model_version", "timestamp")
    received = read_table(spark, tables, "correction_batches").where(
        F.col("request_id").isNotNull()).select("request_id", "received_at")
    events = log.unionByName(received, allowMissingColumns=True)
    from_now = (Window.partitionBy("request_id").orderBy(F.coalesce("timestamp", "received_at").desc())
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    pairs = (events.withColumn("first_correction", F.min("received_at").over(from_now))
             .where(F.col("timestamp").isNotNull() & F.col("first_correction").isNotNull()))
    first = pairs.groupBy("file_key", "line_no", "model_version", "timestamp").agg(
        F.min("first_correction").alias("first_correction"))
    hours = (F.unix_micros("first_correction") - F.unix_micros("timestamp")) / 3_600_000_000.0
    pct = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    out = first.groupBy("model_version").agg(F.count(F.lit(1)).alias("corrected"), pct.alias("p"))
    return out.select("model_version", "corrected", F.col("p")[0].alias("p50_hours"),
                      F.col("p")[1].alias("p90_hours"), F.col("p")[2].alias("p99_hours"))
