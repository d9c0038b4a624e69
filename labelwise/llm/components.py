"""Connected components of an edge table, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it is connected to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise.  The
    rounds grow with the logarithm of the longest chain.  A node with very many
    neighbours costs one aggregated row and a join that Spark can split.  Returns
    (node, label) for nodes with an edge to another node.
    """
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
                   .distinct(), "components")
    while True:
        both = edges.union(edges.select("label", "node"))
        least = both.groupBy("node").agg(F.min("label").alias("least"))
        large = (both.where("label > node").join(least, "node")
                 .select(F.col("label").alias("node"), F.least("node", "least").alias("label")))
        large = staged(large.distinct(), "components")
        least = large.groupBy("node").agg(F.min("label").alias("least"))
        small = (large.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("label")),
                                           F.struct(F.col("label").alias("node"), F.col("least").alias("label")))))
                 .select("col.*").where("node != label").distinct())
        small = staged(small, "components")
        if _fingerprint(small) == _fingerprint(edges):
            return small
        edges = small


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "label")),
                    F.bit_xor(F.xxhash64("label", F.lit(1), "node"))).first()
    return tuple(row)
