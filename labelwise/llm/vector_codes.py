"""Product quantisation of vectors: one byte-sized code per part of a vector.

Vectors become integers and are cut into equal parts.  Each part position has a
codebook, fitted with Lloyd's algorithm in exact integer arithmetic.  Every vector
carries its codes and exact distances from round to round.  In a later round, a part
whose entry did not move is compared with the moved entries only, because its stored
distance is still exact and all other entries were already no better.  Other parts
are compared with the whole codebook.  Ties go to the lower entry in both cases.

Each round is one pass over the written vectors.  Tasks return sums per codebook
entry, so only codebooks, whose size is fixed, reach the driver.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.staging import small_side, staged
from labelwise.session import ship_package
from labelwise.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Components up to this size keep all distances and sums within 64 bits.
MAX_COMPONENT = 1 << 20


@dataclass
class Codebooks:
    """Entries by part, entry and component, and which of them moved in the last round."""

    entries: np.ndarray
    moved: np.ndarray

    def sha256(self) -> str:
        """Digest of all components as decimal integers, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.reshape(-1).tolist())).encode()).hexdigest()


def finite_vector(vector: Column) -> Column:
    """Whether a vector is not null or empty and holds neither nulls nor non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def scaled_integers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; one of MAX_COMPONENT or more is an error."""
    limit = F.raise_error(F.lit(f"a vector component is not below {MAX_COMPONENT} in size"))
    return F.transform(vector, lambda x: F.when(F.abs(x) < MAX_COMPONENT, F.floor(x.cast("double") * scale))
                       .otherwise(limit.cast("long")))


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``parts`` to each entry."""
    out = np.zeros((len(parts), len(entries)), np.int64)
    for column, values in zip(parts.T, entries.T):
        out += (column[:, None] - values) ** 2
    return out


def assign(vectors: np.ndarray, books: Codebooks, codes: np.ndarray | None = None,
           errors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every part of ``vectors`` (rows x parts x width).

    ``codes`` and ``errors`` are those of the previous round, if there was one.
    """
    first = codes is None
    codes = np.zeros(vectors.shape[:2], np.int64) if first else codes.copy()
    errors = np.zeros(vectors.shape[:2], np.int64) if first else errors.copy()
    for part, (entries, moved) in enumerate(zip(books.entries, books.moved)):
        values = vectors[:, part]
        rescan = np.full(len(values), True) if first else moved[codes[:, part]]
        if rescan.any():
            found = _distances(values[rescan], entries)
            codes[rescan, part] = best = found.argmin(axis=1)
            errors[rescan, part] = found[np.arange(len(found)), best]
        active, kept = np.flatnonzero(moved), ~rescan
        if kept.any() and len(active):
            found = _distances(values[kept], entries[active])
            at = found.argmin(axis=1)
            nearest, entry = found[np.arange(len(found)), at], active[at]
            old, stored = codes[kept, part], errors[kept, part]
            better = (nearest < stored) | ((nearest == stored) & (entry < old))
            codes[kept, part] = np.where(better, entry, old)
            errors[kept, part] = np.where(better, nearest, stored)
    return codes, errors


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with the codes and errors of a new round; narrow, so nothing is shuffled."""
    shared = rows.sparkSession.sparkContext.broadcast(books)
    again = "codes" in rows.columns

    def add(batches):
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = _matrix(batch.column("x"), n).reshape(n, len(shared.value.entries), -1)
            before = [_matrix(batch.column(c), n).astype(np.int64) for c in ("codes", "errors")] if again else []
            found = assign(vectors, shared.value, *before)
            ends = pa.array(np.arange(n + 1) * found[0].shape[1], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.reshape(-1), kind)) for v, kind in zip(found, (pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), batch.column("x"), *lists],
                                             names=["id", "label", "x", "codes", "errors"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(add, f"id {kinds['id']}, label {kinds['label']}, x array<bigint>, codes array<int>, errors array<bigint>")


def _sums(assigned: DataFrame) -> list:
    """Number of parts and sum per component of each used codebook entry."""

    def add(batches):
        total = count = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            codes = _matrix(batch.column("codes"), n)
            vectors = _matrix(batch.column("x"), n).reshape(n, codes.shape[1], -1)
            if total is None:
                total = np.zeros((codes.shape[1], ENTRIES, vectors.shape[2]), np.int64)
                count = np.zeros(total.shape[:2], np.int64)
            for part in range(codes.shape[1]):
                np.add.at(total[part], codes[:, part], vectors[:, part])
                count[part] += np.bincount(codes[:, part], minlength=ENTRIES)
        if total is not None:
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
                                              "n": count[part, entry], "total": total[part, entry].tolist()})

    partial = assigned.select("codes", "x").mapInArrow(add, "part int, entry int, n bigint, total array<bigint>")
    return (partial.select("part", "entry", "n", F.posexplode("total").alias("at", "value"))
            .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).collect())


def _moved(books: Codebooks, sums: list) -> Codebooks:
    """Each used entry becomes the floored mean of its parts; unused entries stay."""
    entries = books.entries.copy()
    for row in sums:
        entries[row["part"], row["entry"], row["at"]] = row["value"] // row["n"]
    return Codebooks(entries, (entries != books.entries).any(axis=2))


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, Codebooks | None]:
    """Codes (id, label, x, codes, errors) of all usable vectors, and the codebooks.

    Components become ``floor(scale * x)``.  Codebooks start from the vectors with the
    ENTRIES smallest ids, or from all if there are fewer; null ids come last, and rows
    that repeat an id count each.  Vectors that are null or empty, or that hold nulls or
    non-finite components, are left out; without any other there are no rows and no
    codebooks.  The rest must have one length, a multiple of ``parts``, and components
    below MAX_COMPONENT; anything else is an error.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = staged(vectors.where(finite_vector(vectors[vector_col]))
                  .select(vectors[id_col].alias("id"), vectors[label_col].alias("label"),
                          scaled_integers(vectors[vector_col], scale).alias("x")), "integer-vectors")
    start = [r["x"] for r in rows.orderBy(F.col("id").asc_nulls_last(), "x").limit(ENTRIES).select("x").collect()]
    if not start:
        return rows.select("id", "label", "x", F.lit(None).cast("array<int>").alias("codes"),
                           F.lit(None).cast("array<bigint>").alias("errors")), None
    width = len(start[0])
    if width % parts or not rows.where(F.size("x") != width).isEmpty():
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    entries = np.array(start, np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    books = Codebooks(entries, np.full(entries.shape[:2], True))
    for _ in range(rounds):
        rows = staged(_assigned(rows, books), "assigned-vectors")
        books = _moved(books, _sums(rows))
    return staged(_assigned(rows, books), "assigned-vectors"), books


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code, exact error and the error of all vectors with the same label, for every usable embedding."""
    coded, books = compress(read_table(spark, tables, "embeddings"))
    total = lambda errors: F.aggregate(errors, F.lit(0).cast("long"), lambda s, x: s + x)
    rows = coded.select(F.col("id").alias("vec_id"), "label", total(F.col("errors")).alias("error"),
                        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0"))), "").alias("code"))
    by_label = staged(rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    return (rows.join(small_side(by_label), F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256")))
