"""Multinomial logistic regression in few passes over the data.

Minimizes ``sum(weight * log-loss) / sum(weight) + penalty * ||W||^2 / 2`` over all rows, with
unpenalized intercepts.  Each pass is one Spark job that adds up the gradient; L-BFGS on its
sum takes the steps.  Term weights of texts are badly scaled for that method: common terms
occur together, and classes differ in size.  So steps are preconditioned with an estimate of
the curvature, the product of the terms' second moments and the classes' covariance.  That
takes tens of passes where plain L-BFGS takes hundreds.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.session import ship_package

#: Rows that a task multiplies at once.
BLOCK_ROWS = 512
#: First terms whose joint second moments shape the steps; of others only their own do.
JOINT_TERMS = 300
#: Terms fitted first, on their own: rarer ones need only the last passes, and theirs are the large gradients.
COMMON_TERMS = 2_000
#: Stopping tolerance down to which single precision resolves the changes of the loss.
SINGLE_PRECISION_TOL = 1e-6
#: Earlier steps that L-BFGS remembers.
MEMORY = 6


def _blocks(batches: Iterable[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    """Rows as pickled blocks: terms held, position of each weight among them, row of each, weights, labels, row weights.

    The intercept is a last term that every row holds with weight 1.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            n = part.num_rows
            held, weights = part["indices"].flatten().to_numpy(), part["values"].flatten().to_numpy()
            row = np.repeat(np.arange(n), np.diff(part["indices"].offsets.to_numpy()))
            used, position = np.unique(np.append(held, np.full(n, terms)), return_inverse=True)
            block = (used, position.astype(np.int32), np.append(row, np.arange(n)).astype(np.int16), np.append(weights, np.ones(n)),
                     part["label"].to_numpy().astype(np.int32), part["weight"].to_numpy())
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})


def _matrix(block: tuple, precision: type = np.float64) -> np.ndarray:
    used, position, row, weights, label, _ = block
    x = np.zeros((len(label), len(used)), precision)
    x[row, position] = weights
    return x


def _moments(blocks: Iterable[tuple], terms: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Weighted second moments: joint ones of the first terms and the intercept, and each term's own."""
    first = min(terms, JOINT_TERMS)
    joint, own = np.zeros((first + 1, first + 1)), np.zeros(terms + 1)
    for block in blocks:
        used, x = block[0], _matrix(block)
        weighted = x * block[5][:, None]
        own[used] += (x * weighted).sum(0)
        at = np.flatnonzero((used < first) | (used == terms))
        to = np.minimum(used[at], first)
        joint[np.ix_(to, to)] += x[:, at].T @ weighted[:, at]
    yield joint, own


def _gradient(blocks: Iterable[tuple], coefficients: np.ndarray, terms: int, parts: int) -> Iterator[tuple[int, tuple]]:
    """This task's share of loss and gradient; the terms that it holds are dealt to ``parts``.

    Terms beyond the given coefficients take no part; the last row is the intercept.  Blocks are
    multiplied in the precision of the coefficients and added up in double precision.
    """
    last = len(coefficients) - 1
    total, loss, held = np.zeros(coefficients.shape), 0.0, np.zeros(len(coefficients), bool)
    for block in blocks:
        label, weight = block[4], block[5]
        known = (block[0] < last) | (block[0] == terms)
        used, x = np.minimum(block[0][known], last), _matrix(block, coefficients.dtype.type)
        x = x if known.all() else x[:, known]
        score = x @ coefficients[used]
        score -= score.max(1, keepdims=True)
        share = np.exp(score)
        norm = share.sum(1)
        rows = np.arange(len(label))
        loss += float(weight @ (np.log(norm) - score[rows, label]))
        share /= norm[:, None]
        share[rows, label] -= 1.0
        total[used] += x.T @ (share * weight[:, None].astype(share.dtype))
        held[used] = True
    for part in range(parts):
        at = np.flatnonzero(held[part::parts])
        yield part, (loss if part == 0 else 0.0, at, total[part::parts][at])


def _added(shares: Iterable[tuple[int, tuple]], terms: int, classes: int, parts: int) -> Iterator[tuple]:
    sums: dict[int, np.ndarray] = {}
    loss = 0.0
    for part, (share, at, rows) in shares:
        if part not in sums:
            sums[part] = np.zeros((len(range(part, terms + 1, parts)), classes))
        loss += share
        sums[part][at] += rows
    # Single precision on the way to the driver: far finer than any step needs.
    yield loss, {part: rows.astype(np.float32) for part, rows in sums.items()}


def _preconditioner(joint: np.ndarray, own: np.ndarray, share: np.ndarray, penalty: float) -> Callable[[np.ndarray], np.ndarray]:
    """Divides a gradient by the estimated curvature: terms' moments times classes' covariance, plus the penalty."""
    first = min(len(joint), len(own)) - 1
    kept = np.append(np.arange(first), len(joint) - 1)
    scale, basis = np.linalg.eigh(joint[np.ix_(kept, kept)])
    spread, classes = np.linalg.eigh(np.diag(share) - np.outer(share, share))
    scale, spread = scale.clip(0), spread.clip(0)

    def divide(gradient: np.ndarray) -> np.ndarray:
        turned = gradient @ classes
        out = turned / (own[:, None] * spread + penalty)
        top = np.append(np.arange(first), len(own) - 1)
        out[top] = basis @ ((basis.T @ turned[top]) / (scale[:, None] * spread + penalty))
        return out @ classes.T

    return divide


def minimize(value: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray,
             divide: Callable[[np.ndarray], np.ndarray], max_iter: int, tol: float) -> tuple[np.ndarray, int]:
    """L-BFGS from ``start``; ends when a full step changes the value by less than ``tol`` of it."""
    at, steps = start, []
    now, gradient = value(at)
    for iteration in range(1, max_iter + 1):
        move, used = gradient.copy(), []
        for step, change, product in reversed(steps):
            used.append(np.vdot(step, move) / product)
            move -= used[-1] * change
        move = divide(move)
        if steps:
            step, change, product = steps[-1]
            move *= product / np.vdot(change, divide(change))
        for (step, change, product), factor in zip(steps, reversed(used)):
            move += (factor - np.vdot(change, move) / product) * step
        slope, length = float(np.vdot(gradient, move)), 1.0
        if slope <= 0:
            return at, iteration - 1
        while True:
            then, new = value(at - length * move)
            if then <= now - 1e-4 * length * slope:
                break
            length /= 2
            if length < 1e-6:  # no decrease within the precision of the value
                return at, iteration - 1
        step, change = (-length * move).astype(np.float32), (new - gradient).astype(np.float32)
        product = float(np.vdot(step, change))
        if product > 0:
            steps = [*steps, (step, change, product)][-MEMORY:]
        at, gradient, gain, now = at - length * move, new, now - then, then
        if length == 1.0 and gain <= tol * abs(now):
            return at, iteration
    return at, max_iter


def fit(rows: DataFrame, terms: int, classes: int, penalty: float, max_iter: int, tol: float) -> tuple[LogisticRegressionModel, int]:
    """Fit on rows (features, label, weight); returns the model and the iterations taken.

    ``features`` are sparse vectors over ``terms``, best in falling order of frequency, and
    labels are 0 to ``classes`` - 1.  The rows are persisted meanwhile.
    """
    spark = rows.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    parts = sc.defaultParallelism
    vector = F.unwrap_udt("features")
    precision = np.float32 if tol >= SINGLE_PRECISION_TOL else np.float64
    # One partition per core: each adds up a gradient of its own.  Tasks hold one block at a time.
    # Texts of one class share terms, so blocks sorted by class are narrower.
    data: RDD = (rows.select(vector["indices"].alias("indices"), vector["values"].alias("values"),
                             F.col("label").cast("int").alias("label"), F.col("weight").cast("double").alias("weight"))
                 .repartition(parts).sortWithinPartitions("label").mapInArrow(lambda batches: _blocks(batches, terms), "block binary")
                 .rdd.map(lambda row: pickle.loads(row["block"])).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        joint, own = data.mapPartitions(lambda blocks: _moments(blocks, terms)).treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1]))
        total = own[terms]
        share = np.zeros(classes)
        for row in rows.groupBy("label").agg(F.sum("weight").alias("weight")).collect():
            share[int(row["label"])] = row["weight"] / total

        def value(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            sent, last = sc.broadcast(coefficients.astype(precision)), len(coefficients) - 1
            found = (data.mapPartitions(lambda blocks: _gradient(blocks, sent.value, terms, parts)).partitionBy(parts, int)
                     .mapPartitions(lambda shares: _added(shares, last, classes, parts)).collect())
            sent.destroy()
            gradient = np.zeros_like(coefficients)
            for _, sums in found:
                for part, added in sums.items():
                    gradient[part::parts] = added
            gradient /= total
            gradient[:last] += penalty * coefficients[:last]
            loss = sum(loss for loss, _ in found) / total
            return loss + penalty / 2 * float(np.vdot(coefficients[:last], coefficients[:last])), gradient

        found, iterations = np.log(share.clip(1e-12))[None, :], 0
        for count in sorted({min(terms, COMMON_TERMS), terms}):
            start = np.concatenate([found[:-1], np.zeros((count + 1 - len(found), classes)), found[-1:]])
            divide = _preconditioner(joint / total, np.append(own[:count], total) / total, share, penalty)
            most = max_iter - iterations if count == terms else max_iter // 2
            found, taken = minimize(value, start, divide, most, tol)
            iterations += taken
    finally:
        data.unpersist()
    found[terms] -= found[terms].mean()
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", LogisticRegression().uid,
        DenseMatrix(classes, terms, found[:terms].ravel(), False), DenseVector(found[terms]), classes, True)
    return model, iterations
