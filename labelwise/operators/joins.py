"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is one small action on a side that is already small by
    construction (labels, classes, vocabulary); beyond the bound the side is
    left to the planner, which shuffles both sides instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


HOT_KEY_LIMIT = 100_000

#: A key is hot when it holds more than this share of all rows, and at least HOT_KEY_ROWS of them.
HOT_KEY_SHARE = 0.001
HOT_KEY_ROWS = 1_000_000


def heavy_hitters(df: DataFrame, key: str) -> DataFrame:
    """Keys of ``df`` that hold too many rows for one task, from a frequent-items sketch.

    One pass over the key column alone, and nothing is shuffled by key.  The sketch counts no key
    more than 1 / 7,500 of all rows off, so it misses none above HOT_KEY_SHARE.
    """
    most = int(1 / HOT_KEY_SHARE)
    found = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {most}, 10000)").alias("top"), F.count(F.lit(1)).alias("n")).first()
    limit = max(HOT_KEY_ROWS, HOT_KEY_SHARE * found["n"])
    hot = [(item["item"],) for item in found["top"] or () if item["count"] > limit]
    return df.sparkSession.createDataFrame(hot, df.select(key).schema)


def keys_above(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Keys of ``df`` that hold more than ``rows`` rows, by an exact partial count per key."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > rows).select(key))


def salted_join(big: DataFrame, small: DataFrame, key: str, salt_cols: list[str],
                hot: DataFrame, buckets: int, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` that spreads the rows of ``big`` with a ``hot`` key.

    ``hot`` holds each such key once.  Up to HOT_KEY_LIMIT are broadcast; the planner
    decides how to join more.  Rows of
    ``big`` with a hot key get a salt in ``[0, buckets)`` from a hash of
    ``salt_cols`` (deterministic, so a recomputed task gives the same rows);
    rows of ``small`` with a hot key are repeated once per salt.  Other keys
    join on salt 0, unchanged.  The result equals the plain join.
    """
    if hot.isEmpty():
        return big.join(small, key, how)
    hot = bounded_broadcast(hot.withColumn("_hot", F.lit(True)), HOT_KEY_LIMIT)
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*salt_cols), F.lit(buckets))).otherwise(F.lit(0))
    big_salted = big.join(hot, key, "left").withColumn("_salt", salt.cast("long")).drop("_hot")
    replicas = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))) \
        .otherwise(F.array(F.lit(0).cast("long")))
    small_salted = small.join(hot, key, "left").withColumn("_salt", F.explode(replicas)).drop("_hot")
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
