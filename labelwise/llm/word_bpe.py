"""Encoding and decoding of texts with a word-level BPE, through tables of distinct words.

A tokenizer that drops white space encodes every white-space-separated word on
its own.  So each task splits its texts into words, encodes each distinct word of
a block once, and joins the ids back to the texts by position.  Decoding joins
ids to the vocabulary's pieces.  Nothing is shuffled, and memory is bounded by
the size of a block and of the word table.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.llm.word_table import encode_texts, load_tokenizer, return_memory, tokenizer_path
from labelwise.session import ship_package
from labelwise.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
#: Rows that a task works on at a time.
BATCH_ROWS = 2_000


def with_column(df: DataFrame, name: str, kind: T.DataType, make) -> DataFrame:
    """``df`` plus column ``name``, which ``make`` computes from an Arrow record batch.

    A column of that name is replaced.
    """
    ship_package(df.sparkSession)
    schema = T.StructType([f for f in df.schema if f.name != name] + [T.StructField(name, kind)])
    keep = [f.name for f in schema][:-1]

    def add(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), make(batch)], names=[*keep, name])
        return_memory()

    return df.mapInArrow(add, schema)


def encode(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
           tokenizer: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, equal to the tokenizer's own ``encode``.

    ``tokenizer`` is the path of a tokenizer whose white space only separates
    words.  Null and empty texts get an empty list.  All other columns and every
    row, repeated ones included, are kept.
    """
    path = tokenizer or tokenizer_path(WORD_TOKENIZER)

    def ids(batch: pa.RecordBatch) -> pa.Array:
        texts = [(x or "").encode() for x in batch.column(text_col).to_pylist()]
        parts = list(encode_texts(texts, bytes.split, path))
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int64)
        values = np.frombuffer(b"".join(parts), "<i4")
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return with_column(docs, ids_col, T.ArrayType(T.IntegerType()), ids)


@lru_cache(maxsize=2)
def id_pieces(path: str) -> dict[int, str]:
    """The id-to-piece table: one entry per vocabulary item and added token."""
    return {i: piece for piece, i in load_tokenizer(path).get_vocab(with_added_tokens=True).items()}


def decode(docs: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded",
           tokenizer: str | None = None) -> DataFrame:
    """Add the text of each id list: its pieces with single spaces between them.

    That is the tokenizer's ``decode`` with special tokens kept, for a file that
    defines no decoder; another file is an error.  Ids outside the vocabulary are
    skipped.  A null list gives an empty text.
    """
    path = tokenizer or tokenizer_path(WORD_TOKENIZER)
    if load_tokenizer(path).decoder is not None:
        raise ValueError("decoding joins pieces; the tokenizer defines a decoder of its own")

    def text(batch: pa.RecordBatch) -> pa.Array:
        pieces = id_pieces(path)
        return pa.array([" ".join(filter(None, map(pieces.get, (x.values.to_pylist() if x.is_valid else ()))))
                         for x in batch.column(ids_col)], pa.string())

    return with_column(docs, text_col, T.StringType(), text)


def document_word_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    coded = decode(encode(docs).drop("text"))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
