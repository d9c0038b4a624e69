"""Which tickets people should label next, and scoring with models trained elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise import params
from labelwise.functions.text import has_visible_char
from labelwise.operators.linear import score_texts
from labelwise.tables import read_table

QUEUE_LENGTH = 20


def labelling_queue(spark: SparkSession, tables: str, per_label: int = QUEUE_LENGTH) -> DataFrame:
    """Per predicted label, the uncorrected tickets that the model was least sure of.

    Blank texts, curated texts and requests with any correction are left out.  Of lines with
    equal texts the least sure one stands for all.  Each task keeps its own ``per_label`` best
    rows of a label before the shuffle, so a frequent label is no burden.
    """
    line = ["file_key", "line_no"]
    log = read_table(spark, tables, "inference_log").where(has_visible_char(F.col("input_text"))).select(
        *line, "request_id", "input_text", "predicted_category")
    scores = read_table(spark, tables, "prediction_scores").where(F.col("score").isNotNull() & ~F.isnan("score"))
    open_lines = (log.join(scores.select(*line, "score"), line)
                  .join(read_table(spark, tables, "correction_batches"), "request_id", "left_anti")
                  .join(read_table(spark, tables, "golden_examples").select(F.col("text").alias("input_text")), "input_text", "left_anti"))
    order = ["score", *line]
    # Copies of a line are equal texts too.
    texts = open_lines.groupBy("input_text").agg(F.min_by(
        F.struct(*line, "request_id", "score", F.coalesce("predicted_category", F.lit(params.UNKNOWN_LABEL)).alias("predicted_category")),
        F.struct(*order)).alias("row")).select("input_text", "row.*")
    rank = F.row_number().over(Window.partitionBy("predicted_category").orderBy(*order)).cast("int")
    return texts.withColumn("rank", rank).where(F.col("rank") <= per_label).select(
        "predicted_category", "rank", *line, "request_id", "input_text", "score")


def imported_model_scores(spark: SparkSession, tables: str, model_dir: str) -> DataFrame:
    """Label and score of every log line, from the coefficient tables stored in ``model_dir``."""
    terms, classes, coefficients = (spark.read.parquet(f"{model_dir}/{name}") for name in ("terms", "classes", "coefficients"))
    lines = read_table(spark, tables, "inference_log").dropDuplicates(["file_key", "line_no"])
    return score_texts(lines, ["file_key", "line_no"], "input_text", terms, classes, coefficients)
