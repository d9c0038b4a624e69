"""Mixing documents from several sources to target weights, with Spark functions only.

1. Sources share the words of the mix by weight.  No source gives more than a fixed
   multiple of its own words; what it cannot give goes to the others.
2. The documents of a source lie end to end in pseudo-random order, once per repeat.
   The first words of that sequence, as many as the source shall give, are cut into
   blocks of equal length, of which the last may be shorter.
3. A tree splits the blocks among the output shards.  Each node draws, from the
   multivariate hypergeometric distribution, how many blocks of each source go to its
   left half.  So every shard has its exact share of blocks, as if all had been shuffled.
4. Shards take disjoint runs of a source's permuted blocks and order their own blocks
   pseudo-randomly.

Only word counts, positions and numbers of blocks are shuffled, never texts.  All
pseudo-random choices are hashes, so a repeated run gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.llm.staging import let, row_key, small_side, staged
from labelwise.tables import read_table

WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and how often it may use a document.
SHARE, REPEATS = 1.5, 2
BLOCK_WORDS, SHARD_WORDS = 1024, 1 << 20
#: Documents whose positions are summed up in one group.
GROUP_DOCUMENTS = 2_000
WORD = "[^\\x20\\x09-\\x0D]+"
#: Tree levels that one task computes before the nodes are spread over TREE_TASKS.
TOP_LEVELS, TREE_TASKS = 8, 256


@dataclass
class Mix:
    """``documents``: row, id, source number and size.  ``sources``: one row each, with the
    target and the words taken.  ``pieces``: runs of words (row, id, pass, start, words) with
    their shard, block and order in the shard."""

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """Targets of sources (source, source_size, n_docs): a share of all words by weight.

    Weights repeat over the sources in code-point order, null last.  A source stops at
    ``repeats`` times its size; the excess goes to the others by weight.  ``taken`` is the
    target in whole words.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    rows = sizes.withColumn("s", number).withColumn("limit", F.col("source_size") * repeats).withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), F.pmod("s", F.lit(len(weights)))))
    # In order of the level at which a source is full, sources before the final level are full.
    full_at = F.col("limit") / F.col("weight")
    order = Window.orderBy(full_at, "s")
    given = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * share - given) / open_weight)
    level = F.min_by(F.when(F.col("level") <= full_at, F.col("level")),
                     F.when(F.col("level") <= full_at, F.struct(full_at, "s"))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.coalesce(level * F.col("weight"), F.col("limit").cast("double")))
    return (rows.withColumn("target", target).withColumn("taken", F.least(F.round("target").cast("long"), "limit"))
            .drop("limit", "weight", "level"))


def hypergeometric(population: Column, marked: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` from a population are marked: the value at ``uniform`` in [0, 1).

    Walks through the values within ten standard deviations of the mean twice: once to add up
    their relative probabilities, once to find where the sum passes the uniform number.
    """
    size, some = population.cast("double"), marked.cast("double")
    mean = draws * some / F.greatest(size, F.lit(1.0))
    spread = 10 * F.sqrt(mean * (size - some) * (size - draws)) / F.greatest(size - 1, F.lit(1.0)) + 10
    low = F.greatest(F.lit(0), draws + marked - population, F.floor(mean - spread))
    high = F.least(draws, marked, F.ceil(mean + spread))
    following = lambda k: (some - k) * (draws - k) / ((k + 1.0) * (size - some - draws + k + 1))
    start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))

    def walk(values: Column, limit: Column) -> Column:
        step = lambda s, k: F.struct((s.p * following(k)).alias("p"), (s.sum + s.p).alias("sum"),
                                     (s.below + (s.sum + s.p <= limit).cast("long")).alias("below"))
        return F.aggregate(values, start, step)

    return let(F.sequence(low.cast("long"), high.cast("long")), lambda values: F.least(
        F.element_at(values, -1),
        values[0] + let(walk(values, F.lit(-1.0)).getField("sum"), lambda total: walk(values, total * uniform).getField("below"))))


def _uniform(*parts: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def split_blocks(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal source quotas (s, blocks) to shards: one row (shard, s, n) per non-empty share."""
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda t, q: t + q.n)
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("s", F.col("blocks").alias("n")))).alias("quotas")).select(
        "quotas", total.alias("total"), F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"))
    share = lambda shard: F.floor(F.col("total") * shard / shards)
    middle = F.floor((F.col("low") + F.col("high")) / 2)

    def left(quotas: Column, rest: Column, draws: Column) -> Column:
        start = F.struct(rest.alias("rest"), draws.alias("draws"), F.array().cast("array<bigint>").alias("taken"))

        def draw(state: Column, quota: Column) -> Column:
            luck = _uniform("low", "high", quota.s)
            return let(hypergeometric(state.rest, quota.n, state.draws, luck), lambda n: F.struct(
                (state.rest - quota.n).alias("rest"), (state.draws - n).alias("draws"),
                F.concat(state.taken, F.array(n)).alias("taken")))

        return F.aggregate(quotas, start, draw).getField("taken")

    for level in range((shards - 1).bit_length()):
        if level == TOP_LEVELS:
            nodes = nodes.repartition(TREE_TASKS, "low")
        inside = share(F.col("high")) - share(F.col("low"))
        chosen = F.when(F.col("high") - F.col("low") > 1, left(F.col("quotas"), inside, share(middle) - share(F.col("low"))))
        side = lambda count, low, high: F.struct(
            F.zip_with("quotas", "chosen", lambda q, c: F.struct(q.s.alias("s"), count(q, c).alias("n"))).alias("quotas"),
            low.alias("low"), high.alias("high"))
        halves = F.array(side(lambda q, c: c, F.col("low"), middle), side(lambda q, c: q.n - c, middle, F.col("high")))
        leaf = F.array(F.struct("quotas", "low", "high"))
        nodes = (nodes.withColumn("chosen", chosen)
                 .select("total", F.explode(F.when(F.col("chosen").isNull(), leaf).otherwise(halves)).alias("node"))
                 .select("total", "node.*"))
    return nodes.select(F.col("low").alias("shard"), F.inline("quotas")).where("n > 0")


def _placed(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with words, with ``start``: how many words of their source come before them."""
    rows = documents.join(small_side(sources.select("s", "source_size", "taken", F.ceil(F.col("n_docs") / GROUP_DOCUMENTS)
                                                    .alias("groups"))), "s").where("size > 0")
    rows = rows.withColumn("luck", F.xxhash64(F.lit("order"), "key")).withColumn("group", F.pmod("luck", "groups"))
    groups = rows.groupBy("s", "group").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("s").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("s", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("s", "group").orderBy("luck", "key", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    return rows.join(groups, ["s", "group"]).select("row", "id", "s", "size", "source_size", "taken", start.alias("start"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> Mix:
    """Choose which words of which documents the mix takes, how often, and in which shard.

    Words are ``[^\\x20\\x09-\\x0D]+``.  Every source gives its target to the word; a document
    at a block's edge is cut there.  Null and empty texts have no words and no pieces.  A null
    source is a source of its own.  Rows that repeat an id, and rows without one, each take
    part.  An empty table gives an empty mix.  Other columns are ignored.
    """
    size = F.regexp_count(F.coalesce(docs[text_col], F.lit("")), F.lit(WORD)).cast("long")
    sized = staged(docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"),
                               row_key(id_col, text_col).alias("key"), docs[source_col].alias("source"), size.alias("size")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sources = staged(source_targets(sizes, weights, share, repeats)
                     .withColumn("blocks", F.ceil(F.col("taken") / block_words)), "source-targets")
    names = small_side(sources.select(F.col("source").alias("name"), "s"))
    documents = sized.join(names, F.col("source").eqNullSafe(F.col("name"))).select("row", "id", "key", "s", "size")

    times = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    at = F.col("pass") * F.col("source_size") + F.col("start")
    runs = (_placed(documents, sources).withColumn("pass", times).withColumn("from", at)
            .withColumn("to", F.least(at + F.col("size"), "taken")).where(F.col("from") < F.col("to")))
    block = F.explode(F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words)))
    first = F.greatest("from", F.col("block") * block_words)
    pieces = runs.withColumn("block", block).select(
        "row", "id", "s", "pass", "block", (first - F.col("from")).alias("start"),
        (F.least("to", (F.col("block") + 1) * block_words) - first).alias("words"))

    words = sources.agg(F.sum("taken")).first()[0] or 0
    shares = staged(split_blocks(sources.where("blocks > 0").select("s", "blocks"), max(1, -(-words // shard_words))), "shard-quotas")
    earlier = Window.partitionBy("s").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (shares.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .withColumn("place", F.explode(F.sequence(F.col("before"), F.col("before") + F.col("n") - 1)))
             .join(small_side(sources.select("s", "blocks")), "s")
             .select("s", "shard", permuted(F.col("place"), F.col("blocks")).alias("block")))
    order = F.xxhash64(F.lit("block"), "s", "block")
    return Mix(documents, sources, pieces.join(dealt, ["s", "block"]).withColumn("order", order))


def permuted(place: Column, n: Column) -> Column:
    """A one-to-one map of 0 .. n - 1 onto itself: multiples of a prime above any ``n``, modulo n."""
    factor = F.lit((1 << 61) - 1) % n
    return ((place.cast("decimal(19,0)") * factor.cast("decimal(18,0)")) % n.cast("decimal(19,0)")).cast("long")


def mixed_texts(docs: DataFrame, mixed: Mix, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix as texts (shard, order, block, text): the words of each piece with the white space after them.

    Ids must be unique here; rows without an id are left out.  Write the result partitioned by
    shard and sorted by order.
    """
    words = F.regexp_extract_all("text", F.lit(WORD + "[\\x20\\x09-\\x0D]*"), F.lit(0))
    text = F.array_join(F.slice(words, (F.col("start") + 1).cast("int"), F.col("words").cast("int")), "")
    return (mixed.pieces.join(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")), "id")
            .select("shard", "order", "s", "block", "id", "pass", "start", text.alias("text")))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    mixed = mix(read_table(spark, tables, "documents"))
    taken = mixed.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return (mixed.documents.join(taken, "row", "left")
            .join(small_side(mixed.sources.select("s", "source_size", "target")), "s")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
