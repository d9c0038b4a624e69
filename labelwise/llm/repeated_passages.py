"""Passages that several documents share, found with sparse suffixes.

A full suffix array keeps every word position.  Here only suffixes at minimiser
positions are kept: of each run of candidate positions, the one whose next words
hash lowest.  The choice depends on the words alone, so two documents that share a
long enough passage keep the same positions in it.

1. Every kept suffix is keyed by the hash of its first words, half of the least passage.
   Sorting by that key makes suffixes with an equal start neighbours.  Those without an
   equal neighbour in another document are dropped.
2. Around each remaining suffix the match is extended left and right: all passages of
   the least length that contain it are compared by hash, on both sides.  Extending
   neighbours alone would miss passages, as the longest match to the left may be with
   a document further away in the order.
3. Overlapping matches join to the longest repeated spans.

Every shared passage of at least ``min_words`` words is found, and none shorter.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.llm.shingles import window_hashes, word_hashes
from labelwise.llm.staging import packed, row_key, small_side, staged
from labelwise.session import ship_package
from labelwise.tables import read_table

MIN_WORDS = 50
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sparse_positions(keys: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` neighbouring keys, the position of the lowest (the last of ties)."""
    best = np.arange(len(keys))
    reach = 1
    while reach < span and len(best):
        step = min(reach, span - reach)
        if len(best) <= step:
            return best[:0]
        left, right = best[:-step], best[step:]
        best = np.where(keys[left] < keys[right], left, right)
        reach += step
    return best


def _anchor(min_words: int) -> int:
    """Words of a suffix that form its key: half of the least passage."""
    return max(1, min_words // 2)


def _suffix_keys(min_words: int):
    anchor = _anchor(min_words)

    def rows(frames):
        for frame in frames:
            docs, keys = [], []
            for doc, text in zip(frame["doc"], frame["text"]):
                own = window_hashes(word_hashes(text), anchor)
                kept = np.unique(own[np.unique(sparse_positions(own, min_words - anchor + 1))])
                docs.append(np.full(len(kept), doc))
                keys.append(kept)
            yield pd.DataFrame({"suffix": np.concatenate(keys).view(np.int64), "doc": np.concatenate(docs)})

    return rows


def _with_equal_neighbour(frames):
    """Of suffixes in sorted order, those that start like a neighbour from another document.

    The first and last of a partition stay too, because one of their neighbours is out of
    sight; comparing whole passages settles those.
    """
    last = None
    for frame in frames:
        if not len(frame):
            continue
        kept = np.zeros(len(frame) + (last is not None), bool)
        kept[0] = last is None
        frame = pd.concat([last, frame])
        suffix, doc = frame["suffix"].to_numpy(), frame["doc"].to_numpy()
        equal = (suffix[1:] == suffix[:-1]) & (doc[1:] != doc[:-1])
        kept[1:] |= equal
        kept[:-1] |= equal
        last = frame.iloc[-1:]
        yield frame[kept]
    if last is not None:
        yield last


def _extensions(min_words: int):
    """Hashes of the passages around a document's shared suffixes, with their first word."""
    anchor = _anchor(min_words)

    def rows(frames):
        for frame in frames:
            for doc, shared, text in zip(frame["doc"], frame["shared"], frame["text"]):
                words = word_hashes(text)
                own = window_hashes(words, anchor)
                at = sparse_positions(own, min_words - anchor + 1)
                starts = np.flatnonzero(np.isin(own[at], np.asarray(shared, np.int64).view(np.uint64)))
                if len(starts):
                    passages = window_hashes(words, min_words)[starts]
                    yield pd.DataFrame({"passage": passages.view(np.int64), "doc": doc, "start": starts})

    return rows


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Spans of at least ``min_words`` words that another document has too.

    Words are ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased.  Returns doc, start and
    stop (word positions, stop excluded) and first_doc, the smallest document that
    has a passage of the span.  Passages whose first document this is form spans of
    their own, with first_doc equal to doc; the other spans are later copies.  Rows
    with the same id count as one document, and rows without an id go by a hash of
    their text.  Null, empty and short texts have no spans.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    suffixes = staged(rows.mapInPandas(_suffix_keys(min_words), "suffix bigint, doc bigint"), "suffixes")
    shared = suffixes.orderBy("suffix", "doc").mapInPandas(_with_equal_neighbour, suffixes.schema)
    by_doc = staged(shared.groupBy("doc").agg(F.collect_set("suffix").alias("shared")), "shared-suffixes")
    passages = staged(rows.join(small_side(by_doc), "doc").select("doc", "shared", "text")
                      .mapInPandas(_extensions(min_words), "passage bigint, doc bigint, start int"), "passages")
    repeated = (passages.groupBy("passage").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
                .where("first_doc < last_doc").select("passage", "first_doc"))
    found = (passages.join(repeated, "passage")
             .select("doc", "start", "first_doc", (F.col("doc") == F.col("first_doc")).alias("first")))

    order = Window.partitionBy("doc", "first").orderBy("start")
    apart = F.col("start") > F.lag("start").over(order) + min_words
    spans = found.withColumn("span", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(order))
    return (spans.groupBy("doc", "first", "span")
            .agg(F.min("start").alias("start"), (F.max("start") + min_words).alias("stop"),
                 F.min("first_doc").alias("first_doc"))
            .select("doc", "start", "stop", "first_doc"))


def without_later_copies(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each shared passage left in one document and cut from the others.

    Columns stay as they are, but for the text.  A document of which nothing is left is
    dropped; null and empty texts stay.  Rows equal in all columns count as one document.
    """
    keyed = packed(docs)
    text = F.col("doc")[text_col]
    copies = (repeated_spans(keyed.select("row", text.alias("text")), "row", "text", min_words).where("doc != first_doc")
              .groupBy(F.col("doc").alias("row")).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))
    copies = small_side(staged(copies, "later-copies"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, [(s["start"], s["stop"]) for s in own]) for t, own in zip(texts, spans)])

    changed = keyed.join(copies, "row").withColumn("text", cut(text, "spans")).where(F.col("text").rlike(r"\S"))
    fields = [F.col("text") if name == text_col else F.col("doc")[name] for name in docs.columns]
    return keyed.join(copies, "row", "left_anti").select("doc.*").union(changed.select(fields))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` (sorted, word positions) and the white space after them."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(text[at:starts[start]])
        at = starts[stop]
    return "".join([*kept, text[at:]])


def document_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of at least 50 words that several documents share, in each of them."""
    spans = repeated_spans(read_table(spark, tables, "documents"))
    return spans.select(F.col("doc").alias("doc_id"), "start", "stop", F.col("first_doc").alias("first_doc_id"),
                        (F.col("stop") - F.col("start")).cast("long").alias("n_words"))
