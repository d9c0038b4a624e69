"""Merging sorted capture lists into one index ordered by URL key and time.

Every archive gives a run of captures in its own order.  Spark cuts the key range
into parts of bounded size; in each part the pieces of all runs are merged with a
loser tree, which needs one comparison per level for each capture.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.llm.staging import staged

#: Captures in one part of the key range, about.
PART_ROWS = 500_000


def merge_runs(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """Merge sorted sequences: yields (run, position) in the order of their items, ties by run."""
    k = len(runs)
    heads = [0] * k

    def key(run: int) -> tuple:
        done = run < 0 or heads[run] >= len(runs[run])
        return (1,) if done else (0, runs[run][heads[run]], run)

    losers = [-1] * k  # an inner node keeps the loser of its match; the winner moves up
    winners = [*[-1] * k, *range(k)]
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if key(a) < key(b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while k and key(winner) != (1,):
        yield winner, heads[winner]
        heads[winner] += 1
        node = (winner + k) // 2
        while node:
            if key(losers[node]) < key(winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def merged_index(captures: DataFrame, order: list[str]) -> DataFrame:
    """``captures`` in global order of the ``order`` columns, which hold no nulls.

    The table's partitions are the runs; each is sorted where it lies.  The result's
    partitions follow each other in order.  A URL with very many captures spreads over
    parts by its other keys.  An empty table stays empty.
    """
    schema = captures.schema
    runs = (captures.withColumn("_run", F.spark_partition_id()).sortWithinPartitions(*order)
            .withColumn("_place", F.monotonically_increasing_id()))
    runs = staged(runs, "capture-runs")
    parts = runs.count() // PART_ROWS + 1

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(frames)
        if frames:
            part = pd.concat(frames, ignore_index=True)
            pieces = [piece for _, piece in part.groupby("_run", sort=True)]
            keys = [list(piece[order].itertuples(index=False, name=None)) for piece in pieces]
            rows = [pieces[run].index[at] for run, at in merge_runs(keys)]
            yield part.loc[rows, schema.names]

    return runs.repartitionByRange(parts, *order).sortWithinPartitions("_run", "_place").mapInPandas(merge, schema)
