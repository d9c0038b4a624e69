"""Jobs over a client's request log: audits, summaries, latency, samples, log writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise import params
from labelwise.functions.hashing import seeded_rank_key
from labelwise.functions.time import utc_date
from labelwise.session import fresh_dir, use_utc
from labelwise.sources.logs import append_prediction_log, scan_prediction_log
from labelwise.tables import read_table


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "traffic_requests")


def audit_predictions(requests: DataFrame) -> DataFrame:
    """Answered requests marked right or wrong; missing ids and labels get placeholders."""
    true_filled = F.coalesce(F.col("true_category"), F.lit("UNKNOWN"))
    return requests.where(F.col("status") == "OK").select(
        "seq", F.coalesce(F.col("request_id"), F.lit("NO_ID")).alias("request_id"),
        F.col("sent_at").alias("timestamp"), "text", "predicted_category",
        true_filled.alias("true_category"),
        F.coalesce(F.col("predicted_category") == true_filled, F.lit(False)).alias("is_correct"))


def prediction_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Each answered request with a correctness flag."""
    return audit_predictions(_requests(spark, tables))


def request_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, successes, failures, accuracy over successes and mean latency."""
    ok = F.col("status") == "OK"
    correct = ok & F.coalesce(F.col("predicted_category") == F.col("true_category"), F.lit(False))
    agg = _requests(spark, tables).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("successes"),
        F.count_if(correct).alias("correct"), F.avg("latency_s").alias("mean_latency_s"))
    return agg.select(
        "requests", "successes", (F.col("requests") - F.col("successes")).alias("failures"),
        "correct", F.when(F.col("successes") > 0, F.col("correct") / F.col("successes")).alias("accuracy"),
        "mean_latency_s")


def latency_percentiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per status and over all requests ('ALL')."""
    timed = _requests(spark, tables).where(F.col("latency_s").isNotNull())
    pct = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    out = timed.rollup("status").agg(F.count(F.lit(1)).alias("requests"), pct.alias("p"),
                                     F.grouping("status").alias("_all"))
    return out.select(
        F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("status")).alias("status"),
        "requests", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def sample_rows(df: DataFrame, id_col: str, n: int, seed: int = params.SEED) -> DataFrame:
    """Exactly ``n`` rows without replacement (all when fewer), ranked by a seeded hash.

    A distributed top-n: each task keeps its best ``n`` and the driver merges them.
    """
    key = seeded_rank_key(seed, F.col(id_col))
    return df.withColumn("_rk", key).orderBy("_rk", id_col).limit(n).drop("_rk")


def sample_n(spark: SparkSession, tables: str, n: int = 200, seed: int = params.SEED) -> DataFrame:
    """A repeatable sample of 200 labelled requests."""
    return sample_rows(_requests(spark, tables), "seq", n, seed).select("seq", "text", "true_category")


def first_mistakes(spark: SparkSession, tables: str, k: int = 5, n: int = 200,
                   head_chars: int = 50) -> DataFrame:
    """The first ``k`` wrong answers of the sample in send order, texts cut to 50 characters."""
    requests = _requests(spark, tables)
    picked = sample_n(spark, tables, n).select("seq")
    sample = requests.join(F.broadcast(picked), "seq", "left_semi")
    wrong = sample.where((F.col("status") == "OK") & F.col("true_category").isNotNull()
                         & ~F.col("predicted_category").eqNullSafe(F.col("true_category")))
    return wrong.orderBy("seq").limit(k).select(
        "seq", F.substring("text", 1, head_chars).alias("text_head"), "true_category",
        "predicted_category")


def stamp_predictions(requests: DataFrame, model_name: str, model_version: str) -> DataFrame:
    """Served predictions as log rows: the caller's request id else a new UUID, time and model."""
    return requests.select(
        "seq", F.coalesce(F.col("request_id"), F.expr("uuid()")).alias("request_id"),
        F.col("sent_at").alias("timestamp"), F.lit(model_name).alias("model_name"),
        F.lit(model_version).alias("model_version"), F.col("text").alias("input_text"),
        "predicted_category", F.date_format(utc_date(F.col("sent_at")), "yyyy-MM-dd").alias("log_date"))


def inference_log_write(spark: SparkSession, tables: str, log_root: str | None = None,
                        model_name: str = params.MODEL_NAME, model_version: str = "5") -> DataFrame:
    """Append answered requests to a prediction log in daily folders and read them back."""
    root = log_root or fresh_dir(spark, "prediction-log")
    ok = _requests(spark, tables).where(F.col("status") == "OK")
    append_prediction_log(stamp_predictions(ok, model_name, model_version), root)
    return scan_prediction_log(spark, root, extra_columns=["seq"]).select(
        "seq", "request_id", "timestamp", "model_name", "model_version", "input_text",
        "predicted_category", "log_date")


# ---- latency over any span of days ----------------------------------------------------

#: Size of a day's quantile sketch; ranks are then within about 0.2 % of the span's requests.
SKETCH_SIZE = 2_000


def store_latency_summaries(requests: DataFrame, root: str) -> None:
    """Append one small summary per UTC day: number of requests, slowest one, and a quantile sketch.

    Requests without a latency are left out.  A day's later requests can be appended on their
    own; readers merge a day's summaries.
    """
    timed = requests.where(F.col("latency_s").isNotNull() & ~F.isnan("latency_s"))
    (timed.groupBy(utc_date(F.col("sent_at")).alias("day"))
     .agg(F.count(F.lit(1)).alias("requests"), F.max("latency_s").alias("slowest"),
          F.kll_sketch_agg_double("latency_s", SKETCH_SIZE).alias("sketch"))
     .write.mode("append").parquet(root))


def latency_by_span(summaries: DataFrame) -> DataFrame:
    """Requests, slowest and approximate p50, p95 and p99 of every span of days, from summaries alone.

    A running merge per first day: each span adds one day to the one before.  The sketches'
    error does not grow by merging.
    """
    days = summaries.groupBy("day").agg(F.sum("requests").alias("requests"), F.max("slowest").alias("slowest"),
                                        F.kll_merge_agg_double("sketch").alias("sketch"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    spans = days.withColumn("first_days", F.collect_list("day").over(upto)).withColumn("first_day", F.explode("first_days"))
    span = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.select("first_day", F.col("day").alias("last_day"), F.sum("requests").over(span).alias("requests"),
                          F.max("slowest").over(span).alias("slowest"), F.kll_merge_agg_double("sketch").over(span).alias("sketch"))
    points = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, (0.5, 0.95, 0.99))))
    return merged.withColumn("p", points).select(
        "first_day", "last_day", "requests", "slowest", *(F.col("p")[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))))


def latency_history(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Store daily latency summaries of the request log and report every span of days from them."""
    root = out_dir or fresh_dir(spark, "latency-summaries")
    store_latency_summaries(_requests(spark, tables), root)
    return latency_by_span(spark.read.parquet(root))
