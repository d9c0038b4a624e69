"""Monitoring jobs: parse endpoint captures, summarize input quality, test drift, publish.

The current window is the capture files modified in the ``lookback_hours``
before ``as_of``.  Parsing runs in the scan stage; only label counts and the
length histogram are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise import params
from labelwise.functions.text import code_points, length_band
from labelwise.functions.time import instant_literal, iso_z, parse_instant, parse_iso, utc_date
from labelwise.operators import capture as cap
from labelwise.operators import drift
from labelwise.operators.joins import bounded_broadcast
from labelwise.session import fresh_dir, use_utc
from labelwise.sources.csv import read_csv, write_csv
from labelwise.sources.reports import append_metrics, append_report, read_report
from labelwise.tables import read_table, spread

PARSED_SCHEMA = "event_time string, text string, text_len int, pred_label string"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, tables, "capture_lines"))


def cutoff_of(as_of: str, lookback_hours: int) -> dt.datetime:
    return parse_instant(as_of) - dt.timedelta(hours=lookback_hours)


# ---- capture parsing ------------------------------------------------------------------

def capture_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded request and response payloads of every capture line that is a JSON object."""
    return cap.decode_capture(_lines(spark, tables))


def capture_request_text(spark: SparkSession, tables: str) -> DataFrame:
    """Ticket text extracted from each decoded request payload."""
    return cap.with_request_text(capture_decode(spark, tables), "request_payload").select(
        "file_key", "line_no", "text")


def capture_prediction(spark: SparkSession, tables: str,
                       unknown: str = params.UNKNOWN_LABEL) -> DataFrame:
    """Predicted label extracted from each decoded response payload."""
    return cap.with_predicted_label(capture_decode(spark, tables), "response_payload",
                                    unknown=unknown).select("file_key", "line_no", "pred_label")


def response_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label of each response payload, with an error flag where there is none."""
    labelled = cap.with_response_label(capture_decode(spark, tables), "response_payload")
    return labelled.select("file_key", "line_no", "label",
                           F.when(F.col("label").isNull(), F.lit("no label")).alias("error"))


def capture_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Event time, request text, text length and predicted label of every capture line."""
    return cap.parse_capture(_lines(spark, tables))


def capture_parse_legacy(spark: SparkSession, tables: str) -> DataFrame:
    """Capture lines parsed with the older top-level reader."""
    return cap.parse_capture_legacy(_lines(spark, tables))


def recent_file_scan(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF,
                     lookback_hours: int = params.LOOKBACK_HOURS,
                     max_files: int | None = None) -> DataFrame:
    """Lines of capture files modified in the lookback window (no upper bound)."""
    cutoff = instant_literal(cutoff_of(as_of, lookback_hours))
    return cap.recent_lines(_lines(spark, tables), cutoff, max_files).select(
        "file_key", "line_no", "file_modified", "line")


def current_window(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF,
                   lookback_hours: int = params.LOOKBACK_HOURS) -> DataFrame:
    """Parsed capture rows of the lookback window."""
    return cap.parse_capture(recent_file_scan(spark, tables, as_of, lookback_hours))


def text_length(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline length feature: code points of every golden train text (null as 0)."""
    golden = read_table(spark, tables, "golden_examples").where(F.col("split") == "train")
    return golden.select("example_id", code_points(F.col("text")).alias("text_len"))


# ---- input quality --------------------------------------------------------------------

def traffic_health(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF,
                   lookback_hours: int = params.LOOKBACK_HOURS) -> DataFrame:
    """One row of input-quality figures for the lookback window."""
    return current_window(spark, tables, as_of, lookback_hours).agg(*cap.quality_summary(None))


def pred_class_share(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF,
                     lookback_hours: int = params.LOOKBACK_HOURS) -> DataFrame:
    """Rows and share of each predicted label in the lookback window."""
    return cap.label_shares(current_window(spark, tables, as_of, lookback_hours))


def daily_traffic_health(spark: SparkSession, tables: str) -> DataFrame:
    """Input-quality figures of all captured traffic per UTC day of event time."""
    parsed = capture_parse(spark, tables)
    day = utc_date(parse_iso(F.nullif(F.col("event_time"), F.lit(""))))
    return parsed.groupBy(day.alias("day")).agg(*cap.quality_summary(None))


def capture_export(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write all parsed capture rows as headered CSV and return them read back."""
    path = out_dir or fresh_dir(spark, "capture-export")
    export_parsed(capture_parse(spark, tables), path)
    return read_csv(spark, path, PARSED_SCHEMA)


def export_parsed(parsed: DataFrame, path: str) -> None:
    """The four monitoring columns as CSV; absent columns become '' or 0."""
    cols = []
    for name, default in [("event_time", F.lit("")), ("text", F.lit("")),
                          ("text_len", F.lit(0)), ("pred_label", F.lit(""))]:
        cols.append((F.col(name) if name in parsed.columns else default).alias(name))
    write_csv(parsed.select(*cols).withColumn("text_len", F.col("text_len").cast("int")), path)


# ---- drift ----------------------------------------------------------------------------

def _baseline_lengths(spark: SparkSession, tables: str) -> DataFrame:
    return text_length(spark, tables).select(F.col("text_len").alias("value"))


def _current_lengths(spark: SparkSession, tables: str, as_of: str, lookback_hours: int) -> DataFrame:
    return current_window(spark, tables, as_of, lookback_hours).select(F.col("text_len").alias("value"))


def lengths_of_baseline(baseline: DataFrame) -> DataFrame:
    """Text lengths of a stored baseline, from its ``text`` or else its ``text_len`` column.

    A ``text_len`` that is null or not a number counts as 0, and fractions are cut off.
    A baseline with neither column is an error.
    """
    if "text" in baseline.columns:
        return baseline.select(code_points(F.col("text")).alias("value"))
    if "text_len" in baseline.columns:
        number = F.col("text_len").try_cast("double").try_cast("bigint")
        return baseline.select(F.coalesce(number, F.lit(0)).alias("value"))
    raise ValueError("the baseline has neither a text nor a text_len column")


def drift_from_baseline(spark: SparkSession, tables: str, baseline: DataFrame, as_of: str = params.DEFAULT_AS_OF,
                        lookback_hours: int = params.LOOKBACK_HOURS) -> DataFrame:
    """The default drift test of the window against a stored baseline, with the baseline's size and mean length.

    The baseline may hold only lengths, so that no ticket text has to be kept.
    """
    lengths = lengths_of_baseline(baseline)
    size = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")).first()
    tested = drift.drift_summary(lengths, _current_lengths(spark, tables, as_of, lookback_hours))
    return tested.select(F.lit(size["n"]).cast("bigint").alias("n_baseline"),
                         F.lit(size["mean"]).cast("double").alias("mean_baseline"), "*")


def drift_ks(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF,
             lookback_hours: int = params.LOOKBACK_HOURS) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of text length, baseline against the window."""
    return drift.ks_test(_baseline_lengths(spark, tables),
                         _current_lengths(spark, tables, as_of, lookback_hours))


def drift_wasserstein(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF,
                      lookback_hours: int = params.LOOKBACK_HOURS) -> DataFrame:
    """Normalized Wasserstein-1 distance of text length, baseline against the window."""
    return drift.wasserstein_test(_baseline_lengths(spark, tables),
                                  _current_lengths(spark, tables, as_of, lookback_hours))


def drift_low_cardinality(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF,
                          lookback_hours: int = params.LOOKBACK_HOURS) -> DataFrame:
    """Categorical drift test of the text-length band (empty, short, normal)."""
    band = length_band(F.col("value")).alias("value")
    return drift.categorical_test(
        _baseline_lengths(spark, tables).select(band),
        _current_lengths(spark, tables, as_of, lookback_hours).select(band))


def drift_summary(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF,
                  lookback_hours: int = params.LOOKBACK_HOURS) -> DataFrame:
    """The default drift test of text length and the share of drifted columns."""
    return drift.drift_summary(_baseline_lengths(spark, tables),
                               _current_lengths(spark, tables, as_of, lookback_hours))


# ---- the monitoring report ------------------------------------------------------------

def summarize_window(parsed: DataFrame, baseline: DataFrame, cutoff: dt.datetime,
                     lookback_hours: int) -> DataFrame:
    """The one-row monitoring summary of a parsed window against a length baseline."""
    health = parsed.agg(*cap.quality_summary(None))
    shares = cap.label_shares(parsed).agg(
        F.map_from_entries(F.collect_list(F.struct("pred_label", "share"))).alias("pred_class_share"))
    shares = shares.select(F.when(F.size("pred_class_share") > 0, F.col("pred_class_share"))
                           .alias("pred_class_share"))
    summary = drift.drift_summary(baseline, parsed.select(F.col("text_len").alias("value")))
    stacked = (health.unionByName(shares, allowMissingColumns=True)
               .unionByName(summary, allowMissingColumns=True))
    def first(c: str):
        return F.first(c, ignorenulls=True).alias(c)

    one = stacked.coalesce(1).agg(
        *[first(c) for c in ["n", "empty_ratio", "short_ratio", "mean_len", "unknown_ratio",
                             "pred_class_share", "failed_tests", "total_tests", "drift_share",
                             "dataset_drift"]])
    return one.select(
        "n", "empty_ratio", "short_ratio", "mean_len", "unknown_ratio", "pred_class_share",
        F.when(F.col("n") > 0, F.col("failed_tests")).alias("failed_tests"),
        F.when(F.col("n") > 0, F.col("total_tests")).otherwise(F.lit(0)).cast("bigint").alias("total_tests"),
        F.when(F.col("n") > 0, F.col("drift_share")).alias("drift_share"),
        F.when(F.col("n") > 0, F.col("dataset_drift")).alias("dataset_drift"),
        F.lit(lookback_hours).cast("int").alias("lookback_hours"),
        F.lit(iso_z(cutoff)).alias("cutoff_utc"))


def metric_rows(report: DataFrame, endpoint: str, model_version: str,
                at: str | dt.datetime) -> DataFrame:
    """Long metric rows of a monitoring summary: one per non-null metric and per class share."""
    scalar = ["n", "empty_ratio", "short_ratio", "mean_len", "unknown_ratio", "drift_share",
              "failed_tests"]
    units = {"n": "count", "failed_tests": "count", "mean_len": "characters"}
    wide = report.select(*[F.col(c).cast("double").alias(c) for c in scalar])
    longs = (wide.unpivot([], scalar, "metric", "value")
             .where(F.col("value").isNotNull())
             .select("metric", F.lit(None).cast("string").alias("class"), "value"))
    shares = report.select(F.explode("pred_class_share").alias("class", "value")).select(
        F.lit("pred_class_share").alias("metric"), "class", F.col("value").cast("double"))
    unit = F.coalesce(F.element_at(F.create_map(*[x for k, v in units.items()
                                                  for x in (F.lit(k), F.lit(v))]), F.col("metric")),
                      F.lit("ratio"))
    return longs.unionByName(shares).select(
        "metric", "class", F.lit(endpoint).alias("endpoint"),
        F.lit(model_version).alias("model_version"), instant_literal(at).alias("time"),
        "value", unit.alias("unit"))


def monitor_report(spark: SparkSession, tables: str, out_dir: str | None = None,
                   as_of: str = params.DEFAULT_AS_OF, lookback_hours: int = params.LOOKBACK_HOURS,
                   endpoint: str = params.ENDPOINT, model_version: str = "5") -> DataFrame:
    """Monitor the window: parse, summarize, test drift, and publish CSV, metrics and report.

    The parsed window is checkpointed once to the shared folder and reused by
    the export, the summary and the drift test.
    """
    root = out_dir or fresh_dir(spark, "monitor")
    cutoff = cutoff_of(as_of, lookback_hours)
    parsed = current_window(spark, tables, as_of, lookback_hours).checkpoint()
    export_parsed(parsed, f"{root}/current_csv")
    report = summarize_window(parsed, _baseline_lengths(spark, tables), cutoff, lookback_hours)
    report = report.checkpoint()
    stamp = iso_z(as_of)
    append_metrics(metric_rows(report, endpoint, model_version, as_of), f"{root}/metrics",
                   f"{endpoint}-{model_version}-{stamp}")
    keys = {"endpoint": endpoint, "model_version": model_version, "time": stamp}
    append_report(report, f"{root}/reports/monitoring", keys)
    return report


def metrics_long(spark: SparkSession, tables: str, out_dir: str | None = None,
                 as_of: str = params.DEFAULT_AS_OF, endpoint: str = params.ENDPOINT,
                 model_version: str = "5") -> DataFrame:
    """The monitoring summary as long metric rows, appended to a metric table and read back."""
    root = out_dir or fresh_dir(spark, "metrics")
    cutoff = cutoff_of(as_of, params.LOOKBACK_HOURS)
    parsed = current_window(spark, tables, as_of).checkpoint()
    report = summarize_window(parsed, _baseline_lengths(spark, tables), cutoff,
                              params.LOOKBACK_HOURS)
    rows = metric_rows(report, endpoint, model_version, as_of)
    return append_metrics(rows, f"{root}/metrics", f"{endpoint}-{model_version}-{iso_z(as_of)}")


def read_monitoring_report(spark: SparkSession, root: str, endpoint: str, model_version: str,
                           at: str) -> DataFrame:
    """The newest monitoring summary stored for an endpoint, version and time."""
    keys = {"endpoint": endpoint, "model_version": model_version, "time": iso_z(at)}
    return read_report(spark, f"{root}/reports/monitoring", keys)


# ---- label mix against the curated classes -------------------------------------------

def label_share_drift(spark: SparkSession, tables: str,
                      threshold: float = drift.JENSEN_SHANNON_THRESHOLD) -> DataFrame:
    """Jensen-Shannon distance between each model version's predicted-label mix and the
    class mix of the curated training rows."""
    golden = read_table(spark, tables, "golden_examples").where(
        (F.col("split") == "train") & F.col("category").isNotNull())
    base = golden.groupBy(F.col("category").alias("label")).agg(F.count(F.lit(1)).alias("nb"))
    base_total = base.agg(F.sum("nb")).first()[0] or 0
    log = read_table(spark, tables, "inference_log")
    cur = (log.select("model_version",
                      F.coalesce(F.col("predicted_category"), F.lit(params.UNKNOWN_LABEL)).alias("label"))
           .groupBy("model_version", "label").agg(F.count(F.lit(1)).alias("nc")))
    cur = cur.withColumn("rows", F.sum("nc").over(Window.partitionBy("model_version")))
    shares = base.select("label", (F.col("nb") / F.lit(float(max(base_total, 1)))).alias("pb"))
    joint = cur.join(bounded_broadcast(shares), "label", "left").withColumn(
        "pb", F.coalesce("pb", F.lit(0.0)))
    pb, pc = F.col("pb"), F.col("nc") / F.col("rows")
    m = (pb + pc) / 2

    def kl(p):
        return F.when(p > 0, p * F.log(p / m)).otherwise(F.lit(0.0))

    # Labels of the baseline that a version never predicts add pb * ln 2 each to
    # KL(p_b || m); their shares sum to one minus the matched baseline share.
    js = joint.groupBy("model_version").agg(
        F.max("rows").alias("rows"),
        (0.5 * (F.sum(kl(pb)) + (1.0 - F.sum(pb)) * F.log(F.lit(2.0)))
         + 0.5 * F.sum(kl(pc))).alias("_jsd"))
    if not base_total:
        js = js.withColumn("_jsd", F.lit(None).cast("double"))
    dist = F.sqrt(F.greatest(F.col("_jsd"), F.lit(0.0)))
    return js.select("model_version", F.col("rows").cast("bigint"), dist.alias("js_distance"),
                     (dist >= threshold).alias("drift"))
