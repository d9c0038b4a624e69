"""Near-duplicate documents by b-bit MinHash signatures.

1. Every text becomes a set of word shingles.  Equal sets collapse to one node.
2. A node keeps the low bits of its minima, packed in integers, and one key per
   band of whole minima.  Nodes that share a band key are candidates.
3. The packed signatures estimate the similarity: matching positions are counted
   with bit operations and corrected for chance matches.  Pairs far below the
   threshold are dropped.
4. The others are confirmed on the full shingle sets.

Pairs of a band bucket are never listed.  First each node is compared with the most
similar of its buckets' hubs, and connected nodes get one label; that settles groups
of close copies at one comparison per node.  Buckets that still hold several labels
are then compared as blocks of bounded size inside tasks, which return only links
between different labels.  So no link is lost, and the output stays linear.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.components import components
from labelwise.llm.shingles import mixed, shingle_set
from labelwise.llm.staging import frame_of, packed, row_key, small_side, staged
from labelwise.llm.word_table import release_tables
from labelwise.session import ship_package
from labelwise.tables import read_table

#: 24 bands of 4 minima miss a pair at similarity 0.8 with a chance of 3 in a million.
BANDS, ROWS = 24, 4
MINIMA = BANDS * ROWS
#: Low bits kept of each minimum, and packed integers per signature.
BITS = 2
WORDS = MINIMA * BITS // 64
#: Estimates may fall this far below the threshold before a pair is dropped: five
#: standard errors of a signature of this length at similarity 0.8.
MARGIN = 0.25
#: Shingles that one side of a block comparison holds at most, unless one text has more.
BLOCK_SHINGLES = 1 << 20

_rng = np.random.default_rng(20240501)
_FACTORS = _rng.integers(1, 1 << 32, MINIMA, np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, MINIMA, np.uint32)

SIGNATURES = "doc bigint, n_shingles bigint, node bigint, bits array<bigint>, bands array<bigint>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a non-empty shingle set."""
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    base = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for i in range(0, len(base), 2048):
        values = base[i:i + 2048, None] * _FACTORS
        values += _OFFSETS
        values ^= values >> np.uint32(15)
        np.minimum(low, (values * np.uint32(0x2C1B3C6D)).min(axis=0), out=low)
    return low


def signature(shingles: np.ndarray) -> tuple[list[int], list[int]]:
    """Packed low bits of the minima, and one key per band."""
    low = minima(shingles)
    kept = (low[:, None] >> np.arange(BITS, dtype=np.uint32)) & 1
    bits = np.packbits(kept.astype(np.uint8).reshape(-1)).view("<i8")
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return bits.tolist(), keys.view(np.int64).tolist()


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures, corrected for minima whose low bits agree by chance."""
    differ = [F.bit_count((x := a[i].bitwiseXOR(b[i])).bitwiseOR(F.shiftrightunsigned(x, 1))
                          .bitwiseAND(F.lit(0x5555555555555555))) for i in range(WORDS)]
    chance = 1 / 2 ** BITS
    return (1 - reduce(lambda x, y: x + y, differ) / MINIMA - chance) / (1 - chance)


def _node(shingles: np.ndarray) -> int:
    """The 64-bit hash that stands for a shingle set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def rows(frames):
        release_tables()
        for frame in frames:
            out = []
            for doc, text in zip(frame["doc"], frame["text"]):
                shingles = shingle_set(text, shingle_words)
                if len(shingles):
                    out.append((doc, len(shingles), _node(shingles), *signature(shingles)))
                else:
                    out.append((doc, 0, None, None, None))
            yield frame_of(out, ["doc", "n_shingles", "node", "bits", "bands"], {"doc", "n_shingles", "node"})

    return docs.mapInPandas(rows, SIGNATURES)


@lru_cache(maxsize=64)
def _recent_set(text: str, length: int) -> np.ndarray:
    """Shingles of a text; a hub's text stands in many pairs."""
    return shingle_set(text, length)


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def check(frames):
        for frame in frames:
            keep = []
            for a, b in zip(frame["text_a"], frame["text_b"]):
                x, y = _recent_set(a, shingle_words), _recent_set(b, shingle_words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield frame.loc[keep, ["a", "b"]]

    sides = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return sides.select("a", "b", "text_a", "text_b").mapInPandas(check, "a bigint, b bigint")


def _block_links(percent: int, shingle_words: int):
    """Compare two blocks of a band bucket: one link from each node to each other label it is similar to."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node").reset_index(drop=True)
        node, label, part = (frame[c].to_numpy() for c in ("node", "label", "part"))
        bits = np.stack(frame["bits"]).view(np.uint64)
        bands = np.stack(frame["bands"])
        earlier = int(np.flatnonzero(bands[0] == frame["band"][0])[0])
        sets = [shingle_set(text, shingle_words) for text in frame["text"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        links = []
        for x in range(len(frame)):
            # Each pair once: in its blocks, in order, and in the first band that it shares.
            other = label != label[x]
            other &= (part != part[x]) if frame["first"][0] != frame["second"][0] else True
            other[:x + 1] = False
            other &= np.minimum(sizes, sizes[x]) * 100 >= percent * np.maximum(sizes, sizes[x])
            if not other.any():
                continue
            differ = bits ^ bits[x]
            differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
            chance = 1 / 2 ** BITS
            near = (1 - np.bitwise_count(differ).sum(axis=1) / MINIMA - chance) / (1 - chance)
            other &= near >= percent / 100 - MARGIN
            other &= ~(bands[:, :earlier] == bands[x, :earlier]).any(axis=1)
            if other.any():
                own = np.zeros(codes.max() + 1, np.int64)
                own[codes[starts[x]:starts[x] + sizes[x]]] = 1
                both = np.add.reduceat(own[codes], starts)
                similar = np.flatnonzero(other & (100 * both >= percent * (sizes + sizes[x] - both)))
                links += [(node[x], node[similar[i]]) for i in np.unique(label[similar], return_index=True)[1]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % of their union in common.

    Returns one row per input row: doc (its id; a hash of the text where the id is
    null), n_shingles, component (the smallest doc that a chain of links reaches)
    and node (the hash of its shingle set).  Texts without words are their own
    component, as are rows without a partner.  Rows that repeat an id with other
    text are grouped by their own text.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    signed = staged(_signatures(rows, shingle_words), "signatures")
    nodes = staged(signed.where("node is not null").groupBy("node")
                   .agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"),
                        F.first("bits").alias("bits"), F.first("bands").alias("bands")), "shingle-sets")
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = staged(members.join(shared, "band"), "bands")
    wanted = staged(nodes.join(members.select("node").distinct(), "node"), "candidates")
    texts = staged(_texts(rows, wanted, shingle_words), "candidate-texts")

    # Every node against the most similar hub of its buckets.
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"))
    bits = wanted.select("node", "bits")
    pairs = members.join(hubs, "band").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    pairs = (pairs.distinct().join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
             .withColumn("near", estimated_similarity(F.col("bits_a"), F.col("bits_b")))
             .where(F.col("near") >= percent / 100 - MARGIN)
             .groupBy("a").agg(F.max_by("b", "near").alias("b")))
    links = staged(_confirmed(pairs, texts, shingle_words, percent), "links")
    labels = staged(_labelled(wanted, links), "labels")

    # The rest: buckets with several labels, block against block.
    open_bands = (members.join(labels, "node").join(wanted.select("node", "n_shingles"), "node").groupBy("band")
                  .agg(F.min("label").alias("low"), F.max("label").alias("high"),
                       F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
                  .where("low != high").select("band", "parts"))
    blocks = (members.join(open_bands, "band")
              .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("node", "band", "part", F.least("part", "other").alias("first"),
                      F.greatest("part", "other").alias("second"))
              .join(labels, "node").join(wanted.select("node", "bits", "bands"), "node").join(texts, "node"))
    more = (blocks.groupBy("band", "first", "second")
            .applyInPandas(_block_links(percent, shingle_words), "a bigint, b bigint"))
    labels = staged(_labelled(wanted, links.union(staged(more, "links"))), "labels")

    first = labels.join(nodes.select("node", "doc"), "node").groupBy("label").agg(F.min("doc").alias("component"))
    grouped = labels.join(first, "label").select("node", "component")
    groups = staged(nodes.select("node", "doc").join(grouped, "node", "left")
                    .select("node", F.coalesce("component", "doc").alias("component")), "groups")
    return (signed.select("doc", "n_shingles", "node").join(groups, "node", "left")
            .select("doc", "n_shingles", F.coalesce("component", "doc").alias("component"), "node"))


def one_of_each_group(docs: DataFrame, text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; all columns stay as they are.

    Rows equal in all columns are near duplicates too.  Texts without words all stay,
    but for such equal rows.
    """
    keyed = packed(docs)
    groups = near_duplicate_groups(keyed.select("row", F.col("doc")[text_col].alias("text")), "row", "text", shingle_words, percent)
    rows = groups.groupBy(F.col("doc").alias("row")).agg(F.count(F.lit(1)).alias("n"),
                                                         F.first(F.col("doc") == F.col("component")).alias("kept"))
    special = staged(rows.where("n > 1 or not kept"), "dropped-rows")
    repeated = keyed.join(small_side(special.where("kept")), "row").dropDuplicates(["row"])
    return keyed.join(small_side(special), "row", "left_anti").select("doc.*").union(repeated.select("doc.*"))


def _labelled(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each node with the smallest node that its links reach."""
    return (nodes.select("node").join(components(links), "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def _texts(rows: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """One text per node, from its first document; rows that repeat the id with other text drop out."""
    found = rows.join(small_side(nodes.select("node", "doc")), "doc")

    def own(frames):
        for frame in frames:
            keep = [_node(shingle_set(text, shingle_words)) == node for node, text in zip(frame["node"], frame["text"])]
            yield frame.loc[keep, ["node", "text"]]

    return found.select("node", "text").mapInPandas(own, "node bigint, text string").dropDuplicates(["node"])


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles; the first of each is kept."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=4)
    return groups.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("doc") == F.col("component")).alias("kept"))
