"""TF-IDF features: vocabulary, smoothed IDF and L2-normalized term weights.

Tokens are the maximal runs of two or more Unicode letters, digits or
underscores of the lower-cased text.  The vocabulary is the ``max_features``
terms with the greatest total count (ties by term); the IDF is
``ln((1 + n) / (1 + df)) + 1``.  MLlib's own IDF omits the ``+ 1``, so the IDF
vector is computed here and applied with ``ElementwiseProduct``.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwise.functions.text import tokens

MAX_VOCABULARY = 1_000_000


def term_statistics(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """count (total occurrences) and df (rows containing the term) for every term."""
    in_order = F.transform(F.array(F.sort_array(tokens(F.col(text_col)))), lambda t: F.transform(
        t, lambda x, i: F.struct(x.alias("term"), (~x.eqNullSafe(F.get(t, i - 1))).alias("first"))))
    return (rows.select(F.explode(in_order[0]).alias("_t")).groupBy("_t.term")
            .agg(F.count(F.lit(1)).alias("count"), F.count_if("_t.first").alias("df")))


def vocabulary(rows: DataFrame, max_features: int, text_col: str = "text") -> DataFrame:
    """The ``max_features`` most frequent terms with count, df and rank (1 = most frequent).

    A distributed top-k: each task keeps its best terms before the final merge.
    """
    if max_features > MAX_VOCABULARY:
        raise ValueError(f"max_features above {MAX_VOCABULARY}")
    stats = term_statistics(rows, text_col)
    top = stats.orderBy(F.col("count").desc(), F.col("term").asc()).limit(max_features)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("term").asc()))
    return top.withColumn("rank", rank.cast("int")).select("term", "count", "df", "rank")


def smoothed_idf(n: int, df: int) -> float:
    return math.log((1.0 + n) / (1.0 + df)) + 1.0


def tfidf_long(rows: DataFrame, vocab: DataFrame, n_fit: int, id_col: str = "row_id",
               text_col: str = "text") -> DataFrame:
    """One row per (id, term) with a non-zero L2-normalized TF-IDF weight.

    Rows sharing an id are treated as one document.  The vocabulary (bounded
    by ``max_features``) is broadcast; the row norm is a per-id aggregate.
    """
    idf = vocab.select("term", (F.log((F.lit(1.0) + n_fit) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))
    docs = rows.select(id_col, text_col).dropDuplicates([id_col])
    tf = (docs.select(id_col, F.explode(tokens(F.col(text_col))).alias("term"))
          .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))
    raw = tf.join(F.broadcast(idf), "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("raw") / norm).alias("weight"))


def tfidf_stages(terms: list[str], idf: list[float], text_col: str = "text",
                 output_col: str = "features") -> list:
    """Pipeline stages mapping a text column to its TF-IDF vector over ``terms``."""
    tokenizer = SQLTransformer(statement=(
        "SELECT *, regexp_extract_all(lower(coalesce(" + text_col + ", '')), "
        "'[\\\\p{L}\\\\p{N}_]{2,}', 0) AS _tokens FROM __THIS__"))
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol="_tf")
    weigh = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf")
    normalize = Normalizer(p=2.0, inputCol="_tfidf", outputCol=output_col)
    drop = SQLTransformer(statement="SELECT * EXCEPT (_tokens, _tf, _tfidf) FROM __THIS__")
    return [tokenizer, counts, weigh, normalize, drop]


def fit_tfidf(rows: DataFrame, max_features: int, text_col: str = "text") -> tuple[PipelineModel, DataFrame, int]:
    """Vocabulary and IDF fitted on ``rows``; returns the feature model, vocabulary and n."""
    n = rows.count()
    vocab = vocabulary(rows, max_features, text_col)
    ordered = vocab.orderBy("rank").select("term", "df").collect()
    terms = [r["term"] for r in ordered]
    idf = [smoothed_idf(n, r["df"]) for r in ordered]
    return PipelineModel(stages=tfidf_stages(terms, idf, text_col)), vocab, n
