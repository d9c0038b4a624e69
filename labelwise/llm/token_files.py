"""Token files: the ids of a corpus in document order, packed in indexed blocks.

``write_token_files`` encodes texts and writes segments of whole documents, sorted
by document id.  A segment is one row of a Parquet table: its documents, their
lengths and one packed payload (see ``frame_of_reference``).  Spark commits the
files, so a lost executor leaves no partial segment.  A small table beside them
holds where each part starts in the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from labelwise.llm.frame_of_reference import pack, unpack
from labelwise.llm.word_table import encode_texts, tokenizer_path
from labelwise.session import fresh_dir, ship_package
from labelwise.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: A segment is closed once it holds this many ids; documents are never split.
SEGMENT_IDS = 1 << 18

SEGMENTS = ("part int, segment int, first long, n_ids long, doc_ids array<long>, "
            "lengths array<long>, payload binary")
#: White space in UTF-8, or the end of the text.
_BLANK = (rb"(?:\s|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80|\Z)")
_AMBIGUOUS = re.compile(b" " + _BLANK)
_WORD_START = re.compile(b"(?= (?!" + _BLANK + b"))")


def spaced_words(text: bytes) -> list[bytes]:
    """Cut before each space that a word follows: a byte-level BPE never joins across it."""
    if _AMBIGUOUS.search(text):
        return [w for w in _WORD_START.split(text) if w]
    first, *rest = text.split(b" ")
    words = [b" " + w for w in rest]
    return [first, *words] if first else words


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode whole texts, end each with ``end_id``, and write them to ``path`` by ascending id.

    Null and empty texts hold only the end id.  Rows without an id come first.
    Repeated ids keep all their rows, ordered by a hash of the text.  An empty
    table gives files without segments.
    """
    ship_package(docs.sparkSession)
    source = tokenizer or tokenizer_path(BYTE_TOKENIZER)
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, first = TaskContext.get().partitionId(), 0, 0
        ids, parts, size = [], [], 0

        def close() -> pa.RecordBatch:
            row = {"part": part, "segment": number, "first": first, "n_ids": size, "doc_ids": ids,
                   "lengths": [len(p) // 4 for p in parts],
                   "payload": pack(np.frombuffer(b"".join(parts), "<u4"))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            texts = [(x or "").encode() for x in batch.column(1).to_pylist()]
            for doc_id, code in zip(batch.column(0).to_pylist(), encode_texts(texts, spaced_words, source, joinable=_WORD_START.match)):
                ids.append(doc_id)
                parts.append(code + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    number, first = number + 1, first + size
                    ids, parts, size = [], [], 0
        if ids:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()),
                        ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])
    order = F.xxhash64("_text")
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    (rows.repartitionByRange("_id", order).sortWithinPartitions("_id", order)
     .mapInArrow(segments, SEGMENTS).write.parquet(f"{path}/segments"))
    totals = docs.sparkSession.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
     .coalesce(1).write.parquet(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str, column: str = "token_ids",
                     kind: T.DataType = T.ArrayType(T.IntegerType()),
                     value: Callable[[np.ndarray], object] = np.ndarray.tolist) -> DataFrame:
    """Documents of the files: doc_id, start (ids before it in the corpus), n_tokens and ``column``.

    ``value`` makes the column from a document's ids, end id included: by default
    the ids themselves.
    """
    ship_package(spark)
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("doc_id", "start", "n_tokens")])
    schema = schema.add(column, kind)
    arrow = to_arrow_type(kind)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"])
                ends = np.cumsum([0, *row["lengths"]])
                found = [value(ids[a:b]) for a, b in pairwise(ends.tolist())]
                starts = ends[:-1] + (row["first"] + row["part_start"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(found, arrow)],
                    names=schema.names)

    # One row per written part, so its size is bounded by the number of tasks of the write.
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return (spark.read.parquet(f"{path}/segments").join(parts, "part")
            .mapInArrow(documents, schema))


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of all documents and read back each one's place, length and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), path)
    return read_token_files(spark, path, "ids_crc32", T.LongType(), ids_checksum)
