"""Written intermediate tables and size-checked joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.session import fresh_dir

#: A side with at most this many rows may be broadcast; larger sides are shuffled.
BROADCAST_ROWS = 300_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    Call it on staged tables of narrow rows, where the count reads file footers only.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def columns_of(df: DataFrame, names: Collection[str] | None = None) -> list[Column]:
    """The columns of ``df``, or those named; names may hold dots and back quotes."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in (df.columns if names is None else names)]


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc`` (a struct of all columns) with ``row``, a hash of them.

    Steps can add columns of any name beside it; ``select("doc.*")`` gives the rows back.
    """
    return docs.select(F.xxhash64(*columns_of(docs)).alias("row"), F.struct(*columns_of(docs)).alias("doc"))


def row_key(id_col: str, text_col: str) -> Column:
    """A non-null integer key: the id, or a hash of the text where the id is null."""
    return F.coalesce(F.col(id_col).cast("long"), F.xxhash64(F.lit("no id"), F.col(text_col)))


def frame_of(rows: list[tuple], columns: list[str], integers: Collection[str]) -> pd.DataFrame:
    """``rows`` as a frame whose ``integers`` columns keep all 64 bits beside missing values."""
    values = zip(*rows) if rows else ((),) * len(columns)
    return pd.DataFrame({name: pd.array(list(column), "Int64") if name in integers else pd.Series(list(column), dtype=object)
                         for name, column in zip(columns, values)})
