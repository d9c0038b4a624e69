"""From curated examples, prediction logs and corrections to training rows.

Golden rows carry weight 1.  Feedback rows pair a logged prediction with a
human correction of the same request: the text comes from the log, the label
from the correction, and the row weighs 2 when the model was wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.functions.text import has_visible_char
from labelwise.operators.joins import heavy_hitters, keys_above, salted_join

TRAINING_COLUMNS = ["text", "category", "source", "sample_weight", "is_misclassified"]

FEEDBACK_JOIN_COLUMNS = [
    "request_id", "input_text", "predicted_category", "true_category",
    "file_key", "line_no", "corr_batch_key", "corr_line_no",
]

FEEDBACK_COLUMNS = [
    "request_id", "file_key", "line_no", "corr_batch_key", "corr_line_no",
    "text", "category", "source", "sample_weight", "is_misclassified",
]


def golden_tag(golden: DataFrame) -> DataFrame:
    """Tag curated examples as golden rows: weight 1.0, not misclassified.

    Nothing is dropped, trimmed or cleaned.
    """
    return golden.select(
        "example_id", "split", "text", "category",
        F.lit("golden").alias("source"),
        F.lit(1.0).alias("sample_weight"),
        F.lit(False).alias("is_misclassified"),
    )


def normalize_corrections(corrections: DataFrame) -> DataFrame:
    """Reduce correction lines to request id and true label.

    The label is ``corrected_category`` when it is set, else ``category``,
    chosen row by row so files of both writer layouts keep their labels.
    """
    columns = set(corrections.columns)
    if "corrected_category" in columns and "category" in columns:
        label = F.coalesce(F.col("corrected_category"), F.col("category"))
    elif "corrected_category" in columns:
        label = F.col("corrected_category")
    elif "category" in columns:
        label = F.col("category")
    else:
        raise ValueError("corrections need a 'corrected_category' or 'category' column")
    return corrections.select(
        "request_id", label.alias("true_category"), "batch_key", "line_no", "received_at")


def latest_corrections(normalized: DataFrame) -> DataFrame:
    """One correction per request id: the greatest received_at, then batch_key, then line_no.

    A partial ``max_by`` aggregation, so a request corrected very often is
    combined map-side before the shuffle.
    """
    order = F.struct("received_at", "batch_key", "line_no")
    return (normalized.where(F.col("request_id").isNotNull())
            .groupBy("request_id")
            .agg(F.max_by(F.struct("true_category", "batch_key", "line_no", "received_at"),
                          order).alias("c"))
            .select("request_id", "c.true_category", "c.batch_key", "c.line_no", "c.received_at"))


def feedback_join(inference: DataFrame, normalized: DataFrame, latest_only: bool = False,
                  hot_key_rows: int | None = None, salt_buckets: int = 64) -> DataFrame:
    """Pair every logged prediction with every correction of the same request id.

    Inner equi-join: null ids never match, and repeated ids on either side
    multiply rows.  With ``latest_only`` each request keeps one correction.

    A request id re-sent very often would concentrate its rows on one task.  Such ids are
    found with a sketch of the log's ids, and their rows are spread over ``salt_buckets``
    tasks (see ``salted_join``).  ``hot_key_rows`` sets the rows that an id may have
    before that; by default it follows from the log's size.
    """
    corrections = latest_corrections(normalized) if latest_only else normalized
    log = inference.select("request_id", "input_text", "predicted_category", "file_key", "line_no")
    corr = corrections.select(
        "request_id", "true_category",
        F.col("batch_key").alias("corr_batch_key"), F.col("line_no").alias("corr_line_no"))
    hot = (heavy_hitters(log, "request_id") if hot_key_rows is None
           else keys_above(log, "request_id", hot_key_rows))
    return salted_join(log, corr, "request_id", ["file_key", "line_no"], hot, salt_buckets).select(*FEEDBACK_JOIN_COLUMNS)


def feedback_weights(joined: DataFrame) -> DataFrame:
    """Training rows from joined feedback: weight 2.0 where the model was wrong.

    Two nulls count as equal, so a null prediction with a label weighs 2.0.
    """
    agrees = F.col("predicted_category").eqNullSafe(F.col("true_category"))
    weight = F.when(agrees, F.lit(1.0)).otherwise(F.lit(2.0))
    return joined.select(
        "request_id", "file_key", "line_no", "corr_batch_key", "corr_line_no",
        F.col("input_text").alias("text"),
        F.col("true_category").alias("category"),
        F.lit("feedback").alias("source"),
        weight.alias("sample_weight"),
        (~agrees).alias("is_misclassified"),
    )


def feedback_clean(feedback: DataFrame) -> DataFrame:
    """Drop rows with null text, null label, or text made only of whitespace.

    Kept rows are unchanged; text is not trimmed.
    """
    return feedback.where(
        F.col("text").isNotNull() & F.col("category").isNotNull() & has_visible_char(F.col("text")))


def union_sources(golden_rows: DataFrame, feedback_rows: DataFrame) -> DataFrame:
    """Stack golden and feedback training rows by column name; missing columns are null."""
    stacked = golden_rows.unionByName(feedback_rows, allowMissingColumns=True)
    return stacked.select(
        F.col("example_id").cast("bigint"), F.col("split").cast("string"),
        F.col("request_id").cast("string"), *TRAINING_COLUMNS)


def weight_summary(training_rows: DataFrame) -> DataFrame:
    """Rows, total weight and misclassified rows per source and category."""
    return (training_rows.groupBy("source", "category")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("sample_weight").cast("double").alias("total_weight"),
                 F.count_if(F.col("is_misclassified")).alias("misclassified")))


def feedback_row_id() -> F.Column:
    """Row id of a feedback row, built from the log line and the correction line."""
    return F.concat_ws(":", F.lit("f"), F.col("request_id"), F.col("file_key"),
                       F.col("line_no").cast("string"), F.col("corr_batch_key"),
                       F.col("corr_line_no").cast("string"))
