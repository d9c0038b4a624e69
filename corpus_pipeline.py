"""From raw documents to token ids: quality rules, deduplication, decontamination, encoding.

Each stage takes (spark, docs, tables_dir) and returns what it keeps.  ``run`` writes every
stage's rows as Parquet and reads them back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm import decontamination, near_duplicates, quality_rules, repeated_passages, word_bpe
from labelwise.llm.staging import columns_of, staged
from labelwise.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose source is rejected."""
    verdict = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    return quality_rules.judge(docs, out=verdict).where(F.col(verdict).kept).select(columns_of(docs))


def near_duplicate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def repeated_passage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an other document keeps."""
    return _recounted(repeated_passages.without_later_copies(docs))


def benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return decontamination.without_questions(docs, read_table(spark, tables, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids of each text and their number."""
    return word_bpe.encode(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where there is such a column, as the length of the text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", length)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("repeated passages", repeated_passage),
    ("benchmark decontamination", benchmark),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
