"""Scoring texts with a linear classifier that is given as tables.

The model is three tables: terms (term, idf), classes (class, intercept) and coefficients
(term, class, coefficient).  It becomes one matrix, which every task gets; texts are then
scored where they are, a block of rows at a time, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from labelwise.functions.text import tokens
from labelwise.session import ship_package

#: Class scores closer to the greatest than this count as tied.
TIE = 1e-9
#: Texts that a task multiplies at once.
BLOCK_ROWS = 512


def _class_scores(row: np.ndarray, term: np.ndarray, rows: int, idf: np.ndarray, matrix: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
    """Scores of ``rows`` texts by class, from the text and the term of each known token."""
    used, position = np.unique(term, return_inverse=True)
    weights = np.bincount(row * len(used) + position, minlength=rows * len(used)).reshape(rows, len(used)) * idf[used]
    norm = np.sqrt((weights * weights).sum(1, keepdims=True))
    return intercepts + np.divide(weights, norm, out=np.zeros_like(weights), where=norm > 0) @ matrix[used]


def score_texts(texts: DataFrame, keys: list[str], text_col: str, terms: DataFrame, classes: DataFrame,
                coefficients: DataFrame) -> DataFrame:
    """``keys``, prediction and score of each text.

    A term weighs its occurrences times its idf, divided by the text's Euclidean norm.  A
    class scores its intercept plus the weighted coefficients.  Of tied classes the first name
    in code-point order wins.  A text without a known term, a null text included, has only
    intercepts.
    """
    ship_package(texts.sparkSession)
    known, named = terms.select("term", F.col("idf").cast("double")).toArrow(), classes.orderBy("class").select(
        "class", F.col("intercept").cast("double")).toArrow()
    held = coefficients.join(terms.select("term"), "term", "left_semi").join(classes.select("class"), "class", "left_semi").select(
        "term", "class", F.coalesce(F.col("coefficient").cast("double"), F.lit(0.0)).alias("coefficient")).toArrow()
    vocabulary, names = known["term"].combine_chunks(), named["class"].combine_chunks()
    matrix = np.zeros((len(vocabulary), len(names)))
    matrix[pc.index_in(held["term"], vocabulary).to_numpy(), pc.index_in(held["class"], names).to_numpy()] = held["coefficient"].to_numpy()
    model = texts.sparkSession.sparkContext.broadcast((vocabulary, names, known["idf"].to_numpy(), matrix, named["intercept"].to_numpy()))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, names, idf, matrix, intercepts = model.value
        for batch in batches:
            found = batch["_tokens"]
            row = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            term = pc.fill_null(pc.index_in(found.flatten(), vocabulary), -1).to_numpy()
            row, term = row[term >= 0], term[term >= 0]
            for at in range(0, len(found), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                a, b = np.searchsorted(row, (at, at + part.num_rows))
                scores = _class_scores(row[a:b] - at, term[a:b], part.num_rows, idf, matrix, intercepts)
                best = scores.max(1)
                first = (scores >= best[:, None] - TIE).argmax(1)
                yield pa.RecordBatch.from_arrays([*(part[key] for key in keys), names.take(pa.array(first)), pa.array(best)],
                                                 names=[*keys, "prediction", "score"])

    rows = texts.select(*keys, F.coalesce(tokens(F.col(text_col)), F.array().cast("array<string>")).alias("_tokens"))
    schema = StructType([*texts.select(*keys).schema]).add("prediction", StringType()).add("score", DoubleType())
    return rows.mapInArrow(score, schema)
