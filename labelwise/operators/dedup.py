"""Keep-last deduplication by exact text.

Spark rows have no order, so the caller names the ordering columns.  One
partial ``max_by`` aggregation per text: a text repeated by a third of all rows
is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per distinct ``key`` value (nulls form one group): the greatest in ``order_cols``."""
    keep = [c for c in df.columns if c != key]
    winner = F.max_by(F.struct(*keep), F.struct(*order_cols)).alias("_w")
    return df.groupBy(key).agg(winner).select(key, "_w.*").select(*df.columns)
