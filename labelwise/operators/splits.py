"""Exact, seeded 80/20 splits that do not depend on partitioning.

Rows rank by the hex MD5 of '<seed>:<id>', ties by id.  The test side gets
``ceil(test_fraction * n)`` rows.  A stratified split gives class ``c`` first
``floor(n_c * n_train / n)`` train places and hands the places left over to the
largest remainders (ties by class name); the best-ranked rows of each class fill
its train places.

How it scales: a window over a whole class would put the biggest class on one
task.  Instead rows are counted per (class, rank bucket), where a bucket is the
leading hex digits of the rank key, so bucket order is rank order.  Cumulative
counts over those small counts show, per class, which buckets are wholly train,
which wholly test, and the one bucket on the boundary.  Only rows of boundary
buckets are ranked, after collapsing exact copies (rows sharing class, rank key
and id) into counts.  A copy group that straddles the boundary is re-emitted
from one representative in chunks, so even a group holding a third of all rows
is spread over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.functions.hashing import rank_bucket, seeded_rank_key
from labelwise.session import checkpoint_root

BUCKET_HEX_DIGITS = 5
COPY_CHUNK_ROWS = 1_000_000
BROADCAST_ROW_LIMIT = 2_000_000


class SplitError(ValueError):
    """The data do not allow the requested split."""


def holdout_size(n: int, test_fraction: float | str | Fraction) -> int:
    """``ceil(test_fraction * n)`` in exact arithmetic; a single row goes to train."""
    if n <= 1:
        return 0
    frac = Fraction(str(test_fraction)) if not isinstance(test_fraction, Fraction) else test_fraction
    return math.ceil(frac * n)


def stratified_quotas(class_counts: dict, test_fraction=0.2) -> dict:
    """Train places per class by largest remainder; raises SplitError when impossible."""
    n = sum(class_counts.values())
    k = len(class_counts)
    t = holdout_size(n, test_fraction)
    train = n - t
    if any(c < 2 for c in class_counts.values()):
        raise SplitError("a class has a single row; a stratified split is impossible")
    if train < k or t < k:
        raise SplitError(f"{n} rows cannot give both sides at least {k} classes")
    quotas = {c: (m * train) // n for c, m in class_counts.items()}
    left = train - sum(quotas.values())
    by_remainder = sorted(class_counts, key=lambda c: (-((class_counts[c] * train) % n),
                                                       c.encode("utf-8")))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def stratified_possible(class_counts: dict, test_fraction=0.2) -> bool:
    """Whether the class-preserving split applies: two rows per class and room for every class."""
    n = sum(class_counts.values())
    k = len(class_counts)
    if n == 0:
        return False
    frac = Fraction(str(test_fraction))
    return (all(c >= 2 for c in class_counts.values())
            and math.floor(frac * n) >= k
            and n - holdout_size(n, test_fraction) >= k)


def bucket_counts(keyed: DataFrame) -> DataFrame:
    """Rows per (class, rank bucket), checkpointed: one pass over the input serves
    the class counts and the boundary search.  Its size is bounded by classes
    times buckets, whatever the input size."""
    return keyed.groupBy("_cls", "_bk").agg(F.count(F.lit(1)).alias("_m")).checkpoint()


def _class_counts(buckets: DataFrame) -> dict:
    rows = buckets.groupBy("_cls").agg(F.sum("_m").alias("n")).collect()
    return {r["_cls"]: r["n"] for r in rows}


#: Columns that ``keyed_rows`` adds: class, rank key and bucket of the rank.
KEY_COLUMNS = ("_cls", "_rk", "_bk")


def keyed_rows(df: DataFrame, id_col: str, class_col: str | None, seed) -> DataFrame:
    """``df`` with the columns that decide a row's side of a split."""
    cls = F.col(class_col) if class_col else F.lit("")
    rk = seeded_rank_key(seed, F.col(id_col))
    return (df.withColumn("_cls", cls)
            .withColumn("_rk", rk)
            .withColumn("_bk", rank_bucket(F.col("_rk"), BUCKET_HEX_DIGITS)))


def assign_split(df: DataFrame, id_col: str, class_col: str | None = None, *,
                 strategy: str = "stratified", seed=42, test_fraction=0.2,
                 split_col: str = "split", materialize: bool = False) -> DataFrame:
    """Add ``split_col`` ('train' or 'test') to every row of ``df``.

    ``strategy`` is 'stratified' (class proportions kept; raises SplitError when
    the data do not allow it), 'random' (class ignored) or 'adaptive'
    (stratified when possible, else random).  The chosen strategy is returned in
    a ``strategy`` column.  Class counts are the one bounded result collected.

    The input is read by three passes (bucket counts, boundary ranking, final
    assignment).  With ``materialize`` it is checkpointed once first, which pays
    off when ``df`` comes out of joins or aggregations.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keyed = keyed_rows(df, id_col, class_col if strategy != "random" else None, seed)
    if materialize:
        keyed = keyed.checkpoint()
    plan = plan_split(keyed, bucket_counts(keyed), id_col, strategy, test_fraction, class_col)
    if plan is None:
        return df.withColumn(split_col, F.lit(None).cast("string")).withColumn(
            "strategy", F.lit(strategy)).limit(0)
    return apply_split(keyed, plan, id_col, split_col).withColumn("strategy", F.lit(plan.strategy))


@dataclass
class SplitPlan:
    """Which rows train, as small tables: everything a row needs to find its own side.

    ``cuts`` names the first bucket of each class that is not wholly train; ``decisions`` holds
    the train rows among the equal keys of those buckets.
    """

    strategy: str
    cuts: DataFrame
    decisions: DataFrame


def plan_split(keyed: DataFrame, buckets: DataFrame, id_col: str, strategy: str, test_fraction=0.2,
               class_col: str | None = None) -> SplitPlan | None:
    """The split of ``keyed`` rows, from their bucket counts and the rows of a few buckets alone.

    Returns None when there are no rows.
    """
    counts = _class_counts(buckets)
    if not counts:
        return None
    if None in counts and strategy != "random":
        raise SplitError(f"{class_col!r} has null values; leave those rows out before splitting")
    chosen = strategy
    if strategy == "adaptive":
        chosen = "stratified" if stratified_possible(counts, test_fraction) else "random"
    if chosen == "stratified":
        quotas = stratified_quotas(counts, test_fraction)
    else:
        buckets = buckets.groupBy(F.lit("").alias("_cls"), "_bk").agg(F.sum("_m").alias("_m"))
        n = sum(counts.values())
        quotas = {"": n - holdout_size(n, test_fraction)}
    return SplitPlan(chosen, *_cuts(_in_classes(keyed, chosen), buckets, id_col, quotas))


def _in_classes(keyed: DataFrame, strategy: str) -> DataFrame:
    """A random split treats all rows as one class."""
    return keyed if strategy == "stratified" else keyed.withColumn("_cls", F.lit(""))


def _cuts(keyed: DataFrame, buckets: DataFrame, id_col: str, quotas: dict) -> tuple[DataFrame, DataFrame]:
    spark = keyed.sparkSession
    quota_df = spark.createDataFrame([(c, int(q)) for c, q in quotas.items()],
                                     "_cls string, _q long")

    # Cumulative counts within each class over the (class, bucket) counts.
    cum = Window.partitionBy("_cls").orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (buckets.withColumn("_end", F.sum("_m").over(cum))
               .withColumn("_start", F.col("_end") - F.col("_m"))
               .join(F.broadcast(quota_df), "_cls"))
    # Per class: the first bucket not wholly train, and how many train places it gets.
    cuts = (buckets.where(F.col("_end") > F.col("_q"))
            .groupBy("_cls")
            .agg(F.min_by(F.struct("_bk", "_start", "_q"), F.col("_bk")).alias("c"))
            .select("_cls", F.col("c._bk").alias("_cut"),
                    (F.col("c._q") - F.col("c._start")).alias("_need"))
            .collect())
    cut_df = spark.createDataFrame([(r["_cls"], r["_cut"], r["_need"]) for r in cuts],
                                   "_cls string, _cut long, _need long")

    # Rank only the boundary buckets; exact copies collapse into one counted key.  The
    # literal bucket numbers let a sorted Parquet file skip all other rows.
    boundary = (keyed.where(F.col("_bk").isin(sorted({r["_cut"] for r in cuts})))
                .join(F.broadcast(cut_df), "_cls").where(F.col("_bk") == F.col("_cut")))
    order = Window.partitionBy("_cls").orderBy("_rk", id_col).rowsBetween(Window.unboundedPreceding, 0)
    decisions = (boundary.groupBy("_cls", "_rk", id_col)
                 .agg(F.count(F.lit(1)).alias("_m"), F.first("_need").alias("_need"))
                 .withColumn("_before", F.sum("_m").over(order) - F.col("_m"))
                 .withColumn("_train", F.least(F.greatest(F.col("_need") - F.col("_before"),
                                                          F.lit(0)), F.col("_m")))
                 .select("_cls", "_rk", id_col, "_m", "_train")
                 .checkpoint())
    return cut_df, decisions


def apply_split(keyed: DataFrame, plan: SplitPlan, id_col: str, split_col: str = "split") -> DataFrame:
    """``keyed`` rows without their key columns, each with its side of a planned split."""
    original = [c for c in keyed.columns if c not in KEY_COLUMNS]
    decisions = plan.decisions
    with_cut = _in_classes(keyed, plan.strategy).join(F.broadcast(plan.cuts), "_cls", "left")
    stats = decisions.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if((F.col("_train") > 0) & (F.col("_train") < F.col("_m"))).alias("straddling"),
    ).first()

    verdict = decisions.select(
        "_cls", "_rk", id_col,
        F.when(F.col("_train") == F.col("_m"), F.lit("train"))
        .when(F.col("_train") == 0, F.lit("test"))
        .otherwise(F.lit("straddle")).alias("_verdict"))
    if stats["keys"] <= BROADCAST_ROW_LIMIT:
        verdict = F.broadcast(verdict)
    decided = with_cut.join(verdict, ["_cls", "_rk", id_col], "left")
    split = (F.when(F.col("_cut").isNull() | (F.col("_bk") < F.col("_cut")), F.lit("train"))
             .when(F.col("_bk") > F.col("_cut"), F.lit("test"))
             .otherwise(F.col("_verdict")))
    result = decided.withColumn(split_col, split)
    plain = result.where(F.col(split_col) != F.lit("straddle")).select(*original, split_col)
    if stats["straddling"] == 0:
        return plain
    return plain.unionByName(_regenerate_straddlers(keyed.sparkSession, result, decisions, id_col, original,
                                                    split_col))


def _regenerate_straddlers(spark: SparkSession, result: DataFrame, decisions: DataFrame,
                           id_col: str, original: list, split_col: str) -> DataFrame:
    """Re-emit copy groups that straddle a boundary: the first ``_train`` copies train.

    Copies are identical, so one representative per group is kept and expanded
    in chunks of COPY_CHUNK_ROWS, spread round-robin over tasks.
    """
    straddle = decisions.where((F.col("_train") > 0) & (F.col("_train") < F.col("_m")))
    keys = ["_cls", "_rk", id_col]
    reps = (result.where(F.col(split_col) == F.lit("straddle"))
            .groupBy(*keys)
            .agg(*[F.first(c).alias(c) for c in original if c not in keys])
            .join(F.broadcast(straddle), keys))
    chunks = (reps.withColumn("_chunk", F.explode(F.sequence(
                F.lit(0).cast("long"), ((F.col("_m") - 1) / COPY_CHUNK_ROWS).cast("long"))))
              .repartition(max(spark.sparkContext.defaultParallelism, 1)))
    lo = F.col("_chunk") * COPY_CHUNK_ROWS
    hi = F.least(lo + COPY_CHUNK_ROWS, F.col("_m")) - 1
    copies = chunks.withColumn("_copy", F.explode(F.sequence(lo, hi)))
    return copies.select(
        *original,
        F.when(F.col("_copy") < F.col("_train"), F.lit("train")).otherwise(F.lit("test")).alias(split_col))


def stratified_split(df: DataFrame, id_col: str, class_col: str, **kw) -> DataFrame:
    return assign_split(df, id_col, class_col, strategy="stratified", **kw)


def random_split(df: DataFrame, id_col: str, **kw) -> DataFrame:
    return assign_split(df, id_col, None, strategy="random", **kw)


def adaptive_split(df: DataFrame, id_col: str, class_col: str, **kw) -> DataFrame:
    return assign_split(df, id_col, class_col, strategy="adaptive", **kw)
