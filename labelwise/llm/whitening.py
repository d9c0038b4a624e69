"""Whitening of vectors with MLlib's distributed block matrices.

Centred vectors are numbered and laid out in blocks of rows.  The transposed matrix
times itself is the scatter matrix, which is as small as a vector is long; its
eigenvectors are found on the driver.  The blocks times the scaled eigenvectors are
the whitened vectors.  Their own covariance is measured in the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.llm.staging import staged
from labelwise.llm.vector_codes import finite_vector, scaled_integers
from labelwise.tables import read_table

COMPONENTS = 32
#: Rows of a block, and blocks whose products one task adds up.
BLOCK_ROWS, BLOCKS_PER_TASK = 4096, 16
#: Components become ``floor(SCALE * c) + SHIFT``.
SCALE, SHIFT = 64, 1_000_000
#: Eigenvalues below this share of the greatest are rounding errors of a constant direction.
NO_VARIANCE = 1e-12


def numbered(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` with a column ``row`` that counts from 0 without gaps; written, so the numbers stay."""
    spread = staged(rows.withColumn("row", F.monotonically_increasing_id()), label)
    part = F.shiftright("row", 33)
    counts = spread.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = staged(counts.select("part", (before - F.shiftleft("part", 33)).alias("offset")), "row-offsets")
    # One row per task that wrote ``spread``.
    return (spread.join(F.broadcast(offsets), part == F.col("part"))
            .withColumn("row", F.col("row") + F.col("offset")).drop("part", "offset"))


def block_matrix(rows: DataFrame, vector: Column, n: int, width: int) -> BlockMatrix:
    """The vectors of numbered ``rows`` in blocks of BLOCK_ROWS rows, each block as wide as a vector."""
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n, width).toBlockMatrix(BLOCK_ROWS, width)


def gram(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself.

    The blocks' products are added in groups of BLOCKS_PER_TASK first; the Python method lacks
    that argument, and its default would bring all blocks together in one task.
    """
    left, right = (m._java_matrix_wrapper._java_model for m in (matrix.transpose(), matrix))
    groups = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    return BlockMatrix(left.multiply(right, groups), matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector: id, n, deviation, whitened, explained and identity_error.

    Every component c of a vector becomes the integer x = floor(64 c) + 1,000,000.  With n
    vectors and sums S, ``deviation`` is the sum of (n x - S)^2, exact, or null beyond 64
    bits.  ``whitened`` holds x - S / n along the eigenvectors of the covariance, by falling
    eigenvalue, each divided by the eigenvalue's root; ``explained`` holds the eigenvalues'
    shares of the total variance.  ``identity_error`` is the greatest difference between the
    measured covariance of ``whitened`` and the identity.

    A component without variance has null in ``whitened`` and is left out of ``identity_error``.
    Vectors that are null or empty, or that hold nulls or non-finite components, are left out;
    the rest must have one length and components below MAX_COMPONENT.  Null and repeated ids are kept, each row on its own, and
    other columns are ignored.  A table without usable vectors gives no rows.
    """
    shifted = F.transform(scaled_integers(vectors[vector_col], SCALE), lambda x: x + SHIFT)
    rows = numbered(vectors.where(finite_vector(vectors[vector_col]))
                    .select(vectors[id_col].alias("id"), shifted.alias("x")), "shifted-vectors")
    sums = {r["at"]: r for r in rows.select(F.posexplode("x").alias("at", "x")).groupBy("at")
            .agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n")).collect()}
    width, n = len(sums), sums[0]["n"] if sums else 0
    if any(s["n"] != n for s in sums.values()):
        raise ValueError("vectors must have one length")
    if not n:
        return rows.select("id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("n", "long"), ("deviation", "long"), ("whitened", "array<double>"), ("explained", "array<double>"),
            ("identity_error", "double"))))
    totals = F.array(*(F.lit(sums[i]["total"]) for i in range(width)))
    away = F.transform("x", lambda x, i: x * n - F.get(totals, i))
    rows = staged(rows.select("id", "row", away.alias("away")), "deviations")

    centred = block_matrix(rows, F.transform("away", lambda d: d / F.lit(float(n))), n, width)
    values, directions = np.linalg.eigh(gram(centred) / n)
    values, directions = values[::-1], directions[:, ::-1]
    used = int((values[:components] > NO_VARIANCE * max(values[0], 0.0)).sum())
    explained = (values / values.sum())[:components].tolist() if used else [None] * min(components, width)
    empty = min(components, width) - used
    if used:
        scaled = directions[:, :used] / np.sqrt(values[:used])
        weights = vectors.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(width, used, scaled.reshape(-1, order="F")))])
        projected = centred.multiply(BlockMatrix(weights, width, used)).toIndexedRowMatrix()
        found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("row", "vector")
        found = staged(found.select("row", vector_to_array("vector").alias("whitened")), "whitened-vectors")
        error = _identity_error(found, n, used)
        rows = rows.join(found, "row")
    else:
        rows, error = rows.withColumn("whitened", F.array().cast("array<double>")), None
    deviation = F.aggregate("away", F.lit(0).cast("long"), lambda s, d: F.try_add(s, F.try_multiply(d, d)))
    return rows.select("id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"),
                       F.concat("whitened", F.array_repeat(F.lit(None).cast("double"), empty)).alias("whitened"),
                       F.lit(explained).cast("array<double>").alias("explained"),
                       F.lit(error).cast("double").alias("identity_error"))


def _identity_error(whitened: DataFrame, n: int, width: int) -> float:
    """The greatest entry of the vectors' covariance, centred first, minus the identity."""
    means = whitened.agg(*(F.avg(F.get("whitened", F.lit(i))).alias(f"m{i}") for i in range(width))).first()
    centred = F.transform("whitened", lambda v, i: v - F.get(F.lit(list(means)), i))
    covariance = gram(block_matrix(whitened, centred, n, width)) / n
    return float(np.abs(covariance - np.eye(width)).max())


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """Whitened embeddings, one row per vector and component."""
    rows = whiten(read_table(spark, tables, "embeddings"))
    parts = rows.select(F.col("id").alias("vec_id"), "n", "deviation", "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened",
                        "part.explained", "identity_error")
