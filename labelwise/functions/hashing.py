"""Seeded, repeatable row ranks that any engine can recompute."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_rank_key(seed: int | str, id_col: Column) -> Column:
    """Lower-case hex MD5 of '<seed>:<id>'; rows rank by it ascending, ties by id."""
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


def rank_bucket(rank_key: Column, hex_digits: int) -> Column:
    """The leading ``hex_digits`` of a rank key as a number; buckets keep rank order."""
    return F.conv(F.substring(rank_key, 1, hex_digits), 16, 10).cast("long")
