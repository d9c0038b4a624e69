"""Latency from stored summaries, scoring with imported coefficients, drift over many values."""

import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelwise.operators.linear import score_texts
from labelwise.operators.running import running_sums
from labelwise.plans import feature_drift
from labelwise.plans.traffic import latency_by_span, store_latency_summaries


def test_spans_of_days_from_summaries(spark, tmp_root):
    """Made-up latencies: a heavy tail, repeated values, a day that arrives in two parts, missing values."""
    rng = random.Random(4)
    rows = [(dt.datetime(2024, 1, day, 5), round(rng.paretovariate(1.5), 2)) for day in (1, 2, 4, 5) for _ in range(3000)]
    odd = [(dt.datetime(2024, 1, 3), None), (dt.datetime(2024, 1, 3), math.nan)]
    table = spark.createDataFrame(rows + odd, "sent_at timestamp, latency_s double")
    early = F.col("sent_at") < F.lit("2024-01-05").cast("timestamp")
    for part in (early, ~early & (F.col("latency_s") < 2), ~early & (F.col("latency_s") >= 2)):
        store_latency_summaries(table.where(part), tmp_root)
    found = latency_by_span(spark.read.parquet(tmp_root)).collect()
    assert len(found) == 10
    for r in found:
        held = sorted(v for t, v in rows if r.first_day <= t.date() <= r.last_day)
        assert (r.requests, r.slowest) == (len(held), held[-1])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(held) if v == value]
            assert ranks[0] - 0.01 * len(held) - 1 <= q * len(held) <= ranks[-1] + 0.01 * len(held) + 1


def test_imported_scores_equal_plain_sums(spark):
    """The model and texts are made up; classes b and c tie on some texts."""
    idf = {"card": 1.5, "fee": 1.0, "login": 2.0}
    intercept = {"a": 0.2, "c": 0.3, "b": 0.3}
    weight = {("card", "a"): 1.0, ("fee", "b"): 0.5, ("fee", "c"): 0.5, ("login", "a"): -2.0, ("login", "b"): 0.1}
    texts = ["card card fee", "FEE", "login card", "unknown words", None, "", "fee login x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = score_texts(rows, ["i"], "text", spark.createDataFrame(list(idf.items()), "term string, idf double"),
                        spark.createDataFrame(list(intercept.items()), "class string, intercept double"),
                        spark.createDataFrame([(*k, v) for k, v in weight.items()], "term string, class string, coefficient double"))
    # Texts are scored where they are: none of their terms is shuffled.
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    for r in found.collect():
        raw = {t: n * idf[t] for t, n in Counter(re.findall(r"\w{2,}", (texts[r.i] or "").lower())).items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1
        scores = {c: b + sum(v / norm * weight.get((t, c), 0) for t, v in raw.items()) for c, b in intercept.items()}
        assert r.score == pytest.approx(max(scores.values()))
        assert r.prediction == min(c for c, s in scores.items() if s >= max(scores.values()) - 1e-9)


def test_running_sums_equal_one_ordered_pass(spark):
    rng = random.Random(2)
    values = {(g, rng.random()): rng.randint(0, 9) for g in ("x", "y", None) for _ in range(300)}
    rows = spark.createDataFrame([(*k, n) for k, n in values.items()], "g string, value double, n long")
    found = {(r.g, r.value): r for r in running_sums(rows.repartition(5), ["g"], "value", ["n"]).collect()}
    assert len(found) == len(values)
    for group in ("x", "y", None):
        total, own = 0, sorted(v for g, v in values if g == group)
        for value, following in zip(own, own[1:] + [None]):
            total += values[group, value]
            r = found[group, value]
            assert (r.n_upto, r.next_value, r.n_total) == (total, following, sum(n for (g, _), n in values.items() if g == group))


def test_monthly_drift_equals_numpy(spark):
    rng = np.random.default_rng(3)
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    data = {("many", jan): rng.normal(0, 1, 2000), ("many", feb): rng.normal(0.05, 1, 900), ("many", mar): rng.normal(1, 1, 500),
            ("few", jan): rng.normal(0, 1, 300), ("few", feb): rng.normal(0, 1, 200), ("few", mar): rng.normal(2, 1, 50),
            ("missing", feb): [1.0]}
    rows = [(m, f, float(v)) for (f, m), values in data.items() for v in values] + [(jan, "missing", None), (mar, "missing", None)]
    found = {(r.feature, r.month): r for r in feature_drift.monthly_drift(
        spark.createDataFrame(rows, "month date, feature string, value double")).collect()}
    assert len(found) == 6
    for month in (feb, mar):
        base, now = data["many", jan], data["many", month]
        grid = np.sort(np.concatenate([base, now]))
        gap = lambda a, b: np.abs(np.searchsorted(np.sort(a), grid, "right") / len(a) - np.searchsorted(np.sort(b), grid, "right") / len(b))
        many, few = found["many", month], found["few", month]
        assert many.test == "wasserstein" and many.statistic == pytest.approx((gap(base, now)[:-1] * np.diff(grid)).sum() / base.std())
        grid = np.sort(np.concatenate([data["few", jan], data["few", month]]))
        assert few.test == "ks" and few.statistic == pytest.approx(gap(data["few", jan], data["few", month]).max())
        none = found["missing", month]
        assert (none.n_baseline, none.test, none.drift) == (0, None, None)
        drifts = month == mar
        assert (many.drift, few.drift, none.drift_share, none.dataset_drift) == (drifts, drifts, float(drifts), drifts)
