"""TF-IDF against hand-computed values and a brute-force Python version."""

import math
import re
from collections import Counter

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from labelwise.operators import features as feat

TOKEN = re.compile(r"[^\W]{2,}")


def py_tokens(text):
    return [t for t in TOKEN.findall((text or "").lower())]


def test_idf_and_first_vector(spark):
    docs = spark.createDataFrame([("1", "aa bb"), ("2", "aa"), ("3", "aa cc")], "row_id string, text string")
    vocab = feat.vocabulary(docs, 10)
    long = {(r["row_id"], r["term"]): r["weight"] for r in feat.tfidf_long(docs, vocab, 3).collect()}
    assert round(long[("1", "aa")], 6) == 0.508542 and round(long[("1", "bb")], 6) == 0.861037
    assert round(feat.smoothed_idf(3, 3), 6) == 1.0 and round(feat.smoothed_idf(3, 1), 6) == 1.693147


def test_vocabulary_ties_by_term(spark):
    docs = spark.createDataFrame([("b a c",), ("bb aa cc dd",), ("dd",)], "text string")
    vocab = feat.vocabulary(docs, 2).orderBy("rank").collect()
    assert [(r["term"], r["count"], r["df"], r["rank"]) for r in vocab] == [("dd", 2, 2, 1), ("aa", 1, 1, 2)]


def test_matches_brute_force_and_pipeline(spark):
    texts = ["Login failed AGAIN!! café_2 ümlaut", "failed failed login", "nothing known here",
             None, "  tabs\tand\nbreaks ÜMLAUT  ", "x y z"]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "row_id string, text string")
    n = len(texts)
    counts, dfs = Counter(), Counter()
    for t in texts:
        toks = py_tokens(t)
        counts.update(toks)
        dfs.update(set(toks))
    vocab_rows = {r["term"]: (r["count"], r["df"]) for r in feat.vocabulary(docs, 100).collect()}
    assert vocab_rows == {t: (counts[t], dfs[t]) for t in counts}
    model, vocab, n_fit = feat.fit_tfidf(docs, 100)
    assert n_fit == n
    terms = model.stages[1].vocabulary
    vectors = {r["row_id"]: r["v"] for r in model.transform(docs).select(
        "row_id", vector_to_array("features").alias("v")).collect()}
    for i, t in enumerate(texts):
        tf = Counter(py_tokens(t))
        raw = {w: c * (math.log((1 + n) / (1 + dfs[w])) + 1) for w, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want = [raw.get(w, 0.0) / norm if norm else 0.0 for w in terms]
        assert all(abs(a - b) < 1e-9 for a, b in zip(vectors[str(i)], want))
    long = feat.tfidf_long(docs, vocab, n)
    sums = {r["row_id"]: r["s"] for r in long.groupBy("row_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()}
    assert all(abs(s - 1.0) < 1e-9 for s in sums.values())
    assert "3" not in sums  # a null text has no terms


def test_unknown_terms_give_zero_vector(spark):
    train = spark.createDataFrame([("aa bb",)], "text string")
    model, _, _ = feat.fit_tfidf(train, 10)
    test = spark.createDataFrame([("zz qq",)], "text string")
    vec = model.transform(test).select(vector_to_array("features").alias("v")).first()["v"]
    assert all(x == 0.0 for x in vec)
