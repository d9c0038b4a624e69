"""Jobs that assemble training data from the warehouse tables.

Each job takes a session and the warehouse folder (one Parquet file per table)
and returns a DataFrame.  Jobs that write take an output root; without one they
write under a fresh folder in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise import params
from labelwise.functions.time import instant_literal, parse_instant
from labelwise.operators import feedback as fb
from labelwise.operators.dedup import keep_last
from labelwise.operators.splits import assign_split
from labelwise.session import fresh_dir, use_utc
from labelwise.sources.snapshots import read_snapshot, write_snapshot
from labelwise.tables import CORRECTION_SCHEMA, LOG_SCHEMA, read_log_table, read_table

TRAINING_SET_COLUMNS = ["split", "row_id", "text", "category", "source", "sample_weight",
                        "is_misclassified"]


# ---- golden and feedback rows ---------------------------------------------------------

def golden_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Curated examples tagged as golden rows with weight 1 and not misclassified."""
    return fb.golden_tag(read_table(spark, tables, "golden_examples"))


def corrections_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Correction lines reduced to request id and true label, chosen row by row."""
    return fb.normalize_corrections(read_log_table(spark, tables, "correction_batches", CORRECTION_SCHEMA))


def feedback_join(spark: SparkSession, tables: str, latest_only: bool = False) -> DataFrame:
    """Every logged prediction paired with every correction of its request id."""
    use_utc(spark)
    return fb.feedback_join(read_log_table(spark, tables, "inference_log", LOG_SCHEMA),
                            corrections_normalize(spark, tables), latest_only=latest_only)


def feedback_join_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Logged predictions paired with only the latest correction of each request."""
    return feedback_join(spark, tables, latest_only=True)


def feedback_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Joined feedback as training rows, weight 2 where the model was wrong."""
    return fb.feedback_weights(feedback_join(spark, tables))


def feedback_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Feedback rows with text, a label and a visible character; text untrimmed."""
    return fb.feedback_clean(feedback_weights(spark, tables))


def union_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Golden and cleaned feedback rows stacked by column name."""
    return fb.union_sources(golden_tag(spark, tables), feedback_clean(spark, tables))


def training_weight_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, total weight and misclassified rows per source and category."""
    return fb.weight_summary(union_sources(spark, tables))


# ---- the next training set ------------------------------------------------------------

def curated_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Curated examples as rows of the training set, each in its own split."""
    return golden_tag(spark, tables).select(
        "split", F.concat(F.lit("g:"), F.col("example_id").cast("string")).alias("row_id"),
        *fb.TRAINING_COLUMNS)


def training_set(spark: SparkSession, tables: str, seed: int = params.SEED,
                 test_fraction: float = params.TEST_FRACTION, received_before: str | None = None,
                 with_text: bool = True) -> DataFrame:
    """Golden rows with their own split plus feedback split 80/20 by class when possible.

    Feedback is not deduplicated against golden and repeated feedback rows stay
    repeated.  With ``received_before`` only earlier corrections count.  Runs one
    small action (class counts) to choose the split.  Without ``with_text`` the rows are
    the same but lack their text, which then is neither shuffled nor stored on the way.
    """
    columns = [c for c in TRAINING_SET_COLUMNS if with_text or c != "text"]
    golden = curated_rows(spark, tables).select(*columns)
    corrections = corrections_normalize(spark, tables)
    if received_before is not None:
        corrections = corrections.where(F.col("received_at") < instant_literal(received_before))
    pairs = fb.feedback_join(read_log_table(spark, tables, "inference_log", LOG_SCHEMA), corrections)
    feedback = fb.feedback_clean(fb.feedback_weights(pairs)).select(
        fb.feedback_row_id().alias("row_id"), *fb.TRAINING_COLUMNS).select(*(c for c in columns if c != "split"))
    split_feedback = assign_split(feedback, "row_id", "category", strategy="adaptive",
                                  seed=seed, test_fraction=test_fraction, materialize=True)
    return golden.unionByName(split_feedback.select(*columns))


def build_training_set(spark: SparkSession, tables: str, snapshot_root: str | None = None,
                       version: str = params.DATA_VERSION, seed: int = params.SEED) -> DataFrame:
    """Build the next weighted training set, write it as ``version``, and return it.

    The rows returned are read back from the written snapshot, so later steps
    start from the stored version rather than recomputing the joins.
    """
    root = snapshot_root or fresh_dir(spark, "snapshots")
    write_snapshot(training_set(spark, tables, seed=seed), root, version)
    return read_snapshot(spark, root, version).select(*TRAINING_SET_COLUMNS)


def snapshot_write(spark: SparkSession, tables: str, snapshot_root: str | None = None,
                   version: str = params.DATA_VERSION) -> DataFrame:
    """Write the training set as ``version`` and return the rows read through 'latest'."""
    root = snapshot_root or fresh_dir(spark, "snapshots")
    write_snapshot(training_set(spark, tables), root, version)
    return read_snapshot(spark, root, "latest").select("version", *TRAINING_SET_COLUMNS)


def compare_training_sets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose number in the train or test side differs between two training sets.

    One row per (row_id, split): 'added' if the row is new, 'removed' if it is gone from
    both sides, else 'moved'.  Both sets are counted in one aggregation by row.
    """
    rows = before.select("row_id", "split", "source", "category", F.lit("before").alias("version")).unionAll(
        after.select("row_id", "split", "source", "category", F.lit("after").alias("version")))
    versions, splits = ("before", "after"), ("train", "test")
    counted = rows.groupBy("row_id").agg(
        F.max("source").alias("source"), F.max("category").alias("category"),
        *(F.count_if((F.col("version") == v) & (F.col("split") == s)).alias(f"{s}_{v}") for v in versions for s in splits))
    change = (F.when(F.col("train_before") + F.col("test_before") == 0, "added")
              .when(F.col("train_after") + F.col("test_after") == 0, "removed").otherwise("moved"))
    sides = F.array(*(F.struct(F.lit(s).alias("split"), F.col(f"{s}_before").alias("rows_before"),
                               F.col(f"{s}_after").alias("rows_after")) for s in splits))
    return (counted.select("row_id", "source", "category", change.alias("change"), F.inline(sides))
            .where("rows_before != rows_after")
            .select("row_id", "split", "source", "category", "change", "rows_before", "rows_after"))


def training_set_changes(spark: SparkSession, tables: str, since: str = params.PREVIOUS_VERSION_AS_OF) -> DataFrame:
    """What the corrections received from ``since`` on change in the training set."""
    return compare_training_sets(training_set(spark, tables, received_before=since, with_text=False),
                                 training_set(spark, tables, with_text=False))


def source_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Training-set rows per split and source, null source as its own group."""
    return training_set(spark, tables).groupBy("split", "source").agg(
        F.count(F.lit(1)).alias("rows"))


def dataset_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per split: rows, columns, distinct classes and the distinct weights used."""
    df = training_set(spark, tables)
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.count_distinct("category").alias("classes"),
        F.sort_array(F.collect_set("sample_weight")).alias("weights"))


def prepare_training_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows ready for fitting, and a one-row count of rows rejected for a null label.

    The input must have ``text`` and ``category``; null text becomes ''; a
    missing weight column defaults to 1.0.
    """
    missing = {"text", "category"} - set(df.columns)
    if missing:
        raise ValueError(f"training rows need columns {sorted(missing)}")
    weight = F.col("sample_weight").cast("double") if "sample_weight" in df.columns else F.lit(1.0)
    row_id = F.col("row_id") if "row_id" in df.columns else F.lit(None).cast("string")
    kept = df.where(F.col("category").isNotNull()).select(
        row_id.alias("row_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.col("category").cast("string").alias("category"),
        weight.alias("sample_weight"))
    rejected = df.agg(F.count_if(F.col("category").isNull()).alias("rejected_null_label"))
    return kept, rejected


def training_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Train rows of the training set, checked and ready for fitting."""
    train = training_set(spark, tables).where(F.col("split") == "train")
    return prepare_training_rows(train)[0]


def training_rejected_labels(spark: SparkSession, tables: str) -> DataFrame:
    """How many train rows of the training set are left out of fitting for a null label."""
    train = training_set(spark, tables).where(F.col("split") == "train")
    return prepare_training_rows(train)[1]


def class_balanced_weights(rows: DataFrame) -> DataFrame:
    """``n / (k * n_c)`` per row, so every class carries the same total weight."""
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("category").alias("k")).first()
    n, k = totals["n"], totals["k"]
    per_class = rows.groupBy("category").agg(F.count(F.lit(1)).alias("_nc"))
    return (rows.join(per_class, "category")
            .select("row_id", "category",
                    (F.lit(float(n)) / (F.lit(float(k)) * F.col("_nc"))).alias("class_weight")))


def balanced_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Class-balanced row weights over the training rows."""
    return class_balanced_weights(training_frame(spark, tables))


# ---- curated-example dedup and splits -------------------------------------------------

def dedup_keep_last(spark: SparkSession, tables: str) -> DataFrame:
    """One curated example per exact text: the last in the order train rows, then test rows."""
    golden = read_table(spark, tables, "golden_examples").select(
        "example_id", "split", "text", "category",
        F.when(F.col("split") == "train", 0).otherwise(1).alias("_side"))
    kept = keep_last(golden, "text", ["_side", "example_id"])
    return kept.select("example_id", "split", "text", "category")


def _labelled_golden(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "golden_examples").where(
        F.col("category").isNotNull()).select("example_id", "category")


def stratified_split(spark: SparkSession, tables: str, seed: int = params.SEED) -> DataFrame:
    """Re-split labelled curated examples 80/20 keeping class proportions."""
    out = assign_split(_labelled_golden(spark, tables), "example_id", "category",
                       strategy="stratified", seed=seed)
    return out.select("example_id", "category", "split")


def random_split(spark: SparkSession, tables: str, seed: int = params.SEED) -> DataFrame:
    """Split all curated examples 80/20 ignoring class."""
    golden = read_table(spark, tables, "golden_examples").select("example_id", "category")
    out = assign_split(golden, "example_id", None, strategy="random", seed=seed)
    return out.select("example_id", "category", "split")


def adaptive_split(spark: SparkSession, tables: str, seed: int = params.SEED) -> DataFrame:
    """Split labelled curated examples by class when the data allow it, else ignore class."""
    out = assign_split(_labelled_golden(spark, tables), "example_id", "category",
                       strategy="adaptive", seed=seed)
    return out.select("example_id", "category", "split", "strategy")


# ---- prediction-log retention and the daily refresh -----------------------------------

def retained_log(log: DataFrame, as_of: str = params.DEFAULT_AS_OF,
                 days: int = params.RETENTION_DAYS) -> DataFrame:
    """Log rows at or after ``as_of`` minus ``days``; rows without a timestamp are kept."""
    cutoff = parse_instant(as_of) - dt.timedelta(days=days)
    ts = F.col("timestamp")
    return log.where(ts.isNull() | (ts >= instant_literal(cutoff)))


def retention_filter(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """Prediction-log rows of the last 90 days before the run date, undated rows kept.

    Without a log there are none.
    """
    use_utc(spark)
    return retained_log(read_log_table(spark, tables, "inference_log", LOG_SCHEMA), as_of)


def refresh_pool(spark: SparkSession, tables: str, as_of: str = params.DEFAULT_AS_OF,
                 labels_from_predictions: bool = False) -> DataFrame:
    """Golden train rows, golden test rows, then recent log rows, one row per exact text.

    The last row in that order wins.  Log rows are labelled with their
    prediction only when ``labels_from_predictions`` (never 'unknown').  Without
    it they carry no label and are dropped, and the optimizer removes the log
    scan from the plan altogether.
    """
    golden = read_table(spark, tables, "golden_examples").select(
        F.concat(F.lit("g:"), F.col("example_id").cast("string")).alias("row_id"),
        "text", "category",
        F.when(F.col("split") == "train", 0).otherwise(1).alias("_src"),
        F.lit(None).cast("timestamp").alias("_ts"), F.lit(None).cast("string").alias("_fk"),
        F.lit(None).cast("int").alias("_ln"), F.col("example_id").alias("_eid"))
    log = retention_filter(spark, tables, as_of)
    if labels_from_predictions:
        label = F.when(F.col("predicted_category") != params.UNKNOWN_LABEL,
                       F.col("predicted_category"))
    else:
        label = F.lit(None).cast("string")
    logs = log.select(
        F.concat(F.lit("l:"), F.col("file_key"), F.lit(":"), F.col("line_no").cast("string")).alias("row_id"),
        F.col("input_text").alias("text"), label.alias("category"),
        F.lit(2).alias("_src"), F.col("timestamp").alias("_ts"), F.col("file_key").alias("_fk"),
        F.col("line_no").alias("_ln"), F.lit(None).cast("bigint").alias("_eid"))
    pool = golden.unionByName(logs).where(F.col("text").isNotNull() & F.col("category").isNotNull())
    return keep_last(pool, "text", ["_src", "_ts", "_fk", "_ln", "_eid"]).select(
        "row_id", "text", "category")


def daily_refresh(spark: SparkSession, tables: str, snapshot_root: str | None = None,
                  as_of: str = params.DEFAULT_AS_OF, seed: int = params.SEED,
                  labels_from_predictions: bool = False, version: str | None = None) -> DataFrame:
    """Pool golden rows with recent logs, keep the last row per text, split afresh 80/20.

    The split is written as a new version; an empty pool writes and returns nothing.
    """
    pool = refresh_pool(spark, tables, as_of, labels_from_predictions)
    split = assign_split(pool, "row_id", "category", strategy="adaptive", seed=seed,
                         materialize=True)
    out = split.select("split", "row_id", "text", "category")
    if out.isEmpty():
        return out
    root = snapshot_root or fresh_dir(spark, "refresh")
    name = version or parse_instant(as_of).strftime("v%Y%m%d-%H%M%S")
    write_snapshot(out, root, name)
    return read_snapshot(spark, root, name).select("split", "row_id", "text", "category")
