"""Drift statistics against hand-computed values and a NumPy version."""

import math

import numpy as np
import pytest

from labelwise.operators import drift
from labelwise.plans.monitoring import lengths_of_baseline


def values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "value int")


def test_ks_and_wasserstein_example(spark):
    b, c = values(spark, range(1, 7)), values(spark, range(3, 9))
    ks = drift.ks_test(b, c).first()
    assert round(ks["statistic"], 6) == 0.333333 and ks["n_baseline"] == 6
    w = drift.wasserstein_test(b, c).first()
    assert round(w["distance"], 6) == 2.0 and round(w["normalized"], 6) == 1.17108


def test_same_sample_has_no_drift(spark):
    b = values(spark, [1, 2, 2, 3, 9, 10, 11, 40])
    ks = drift.ks_test(b, b).first()
    assert ks["statistic"] == 0.0 and ks["p_value"] == 1.0 and ks["drift"] is False
    assert drift.wasserstein_test(b, b).first()["distance"] == 0.0


def test_empty_side_gives_nulls(spark):
    b = values(spark, [1, 2, 3])
    empty = values(spark, []).where("value > 100")
    row = drift.ks_test(b, empty).first()
    assert row["statistic"] is None and row["drift"] is None and row["n_current"] == 0
    summary = drift.drift_summary(b, empty).first()
    assert summary["total_tests"] == 0 and summary["test"] is None


def test_ks_p_value_series(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 60, 400).tolist()
    cur = (rng.integers(0, 60, 300) + 4).tolist()
    row = drift.ks_test(values(spark, base), values(spark, cur)).first()
    grid = np.union1d(base, cur)
    fb = np.searchsorted(np.sort(base), grid, side="right") / len(base)
    fc = np.searchsorted(np.sort(cur), grid, side="right") / len(cur)
    d = float(np.max(np.abs(fb - fc)))
    lam = math.sqrt(400 * 300 / 700) * d
    p = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 200))
    assert abs(row["statistic"] - d) < 1e-12
    assert abs(row["p_value"] - min(max(p, 0.0), 1.0)) < 1e-9


def test_categorical_tests(spark):
    b = spark.createDataFrame([(v,) for v in ["x"] * 50 + ["y"] * 30 + ["z"] * 20], "value string")
    c = spark.createDataFrame([(v,) for v in ["x"] * 20 + ["y"] * 30 + ["z"] * 50], "value string")
    row = drift.categorical_test(b, c).first()
    expected = [50, 30, 20]
    observed = [20, 30, 50]
    chi2 = sum((o - e) ** 2 / e for o, e in zip(observed, expected))
    assert row["test"] == "chisquare" and abs(row["statistic"] - chi2) < 1e-9
    assert abs(row["p_value"] - math.exp(-chi2 / 2)) < 1e-12 and row["drift"] is True
    two = drift.categorical_test(b.where("value != 'z'"), c.where("value != 'z'")).first()
    assert two["test"] == "z"
    p1, p2, n1, n2 = 50 / 80, 20 / 50, 80, 50
    pool = (50 + 20) / 130
    z = (p1 - p2) / math.sqrt(pool * (1 - pool) * (1 / n1 + 1 / n2))
    assert abs(two["statistic"] - z) < 1e-9
    assert abs(two["p_value"] - math.erfc(abs(z) / math.sqrt(2))) < 1e-12


def test_jensen_shannon_on_large_baseline(spark):
    b = spark.createDataFrame([(v,) for v in ["x"] * 600 + ["y"] * 500], "value string")
    c = spark.createDataFrame([(v,) for v in ["x"] * 10 + ["q"] * 10], "value string")
    row = drift.categorical_test(b, c).first()
    pb = {"x": 600 / 1100, "y": 500 / 1100, "q": 0.0}
    pc = {"x": 0.5, "y": 0.0, "q": 0.5}
    m = {k: (pb[k] + pc[k]) / 2 for k in pb}
    def kl(p):
        return sum(p[k] * math.log(p[k] / m[k]) for k in p if p[k] > 0)

    assert row["test"] == "jensenshannon"
    assert abs(row["statistic"] - math.sqrt(0.5 * kl(pb) + 0.5 * kl(pc))) < 1e-9


@pytest.mark.parametrize("rows, spread", [(500, 80), (3000, 80), (300, 3), (3000, 4), (600, 2)])
def test_per_group_verdicts_agree_with_single_tests(spark, rows, spread):
    rng = np.random.default_rng(rows + spread)
    base = values(spark, (10 * rng.integers(0, spread, rows)).tolist() + [None])
    groups = {"same": 10 * rng.integers(0, spread, 200), "shifted": 10 * rng.integers(0, spread, 200) + 150,
              "between": 10 * rng.integers(0, spread, 40) + 3, "one": np.array([20]), "far": np.array([-500, 5000])}
    cur = spark.createDataFrame([(g, int(v)) for g, vs in groups.items() for v in vs] + [("same", None), (None, 20)],
                                "g string, value int")
    per = {r["g"]: r for r in drift.drift_by_group(base, cur, "g").collect()}
    assert per.keys() == {*groups, None} and per[None][1:] == per["one"][1:]
    size = base.where("value is not null")
    kind = drift.choose_test(size.count(), size.distinct().count())
    test, statistic = {"ks": (drift.ks_test, "statistic"), "wasserstein": (drift.wasserstein_test, "normalized"),
                       "categorical": (drift.categorical_test, "statistic")}[kind]
    for g in groups:
        single = test(base, cur.where(f"g = '{g}'").select("value")).first()
        assert per[g]["drift"] == single["drift"]
        assert per[g]["statistic"] == pytest.approx(single[statistic], rel=1e-9, abs=1e-9)


def test_an_empty_baseline_leaves_groups_undecided(spark):
    cur = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "g string, value int")
    found = drift.drift_by_group(values(spark, []), cur, "g").collect()
    assert sorted(map(tuple, found)) == [("a", None, None), ("b", None, None)]


def test_chi_square_with_four_degrees_of_freedom(spark):
    b = spark.createDataFrame([(v,) for v in [1] * 30 + [2] * 25 + [3] * 20 + [4] * 15 + [5] * 10], "value int")
    c = spark.createDataFrame([(v,) for v in [1] * 10 + [2] * 15 + [3] * 20 + [4] * 25 + [5] * 30], "value int")
    row = drift.categorical_test(b, c).first()
    exp = [30, 25, 20, 15, 10]
    obs = [10, 15, 20, 25, 30]
    chi2 = sum((o - e) ** 2 / e for o, e in zip(obs, exp))
    half = chi2 / 2
    p = math.exp(-half) * (1 + half)
    assert row["test"] == "chisquare" and abs(row["p_value"] - p) < 1e-12
    summary = drift.drift_summary(b, c).first()
    assert summary["total_tests"] == 1 and summary["failed_tests"] == 1 and summary["test"] == "chisquare"


def test_lengths_of_a_stored_baseline(spark):
    stored = spark.createDataFrame([(x,) for x in ["12", "7.9", "n/a", None, "", "NaN"]], "text_len string")
    assert [r["value"] for r in lengths_of_baseline(stored).collect()] == [12, 7, 0, 0, 0, 0]
    texts = spark.createDataFrame([("abc", "99"), (None, "99")], "text string, text_len string")
    assert [r["value"] for r in lengths_of_baseline(texts).collect()] == [3, 0]
    with pytest.raises(ValueError, match="neither"):
        lengths_of_baseline(stored.withColumnRenamed("text_len", "size"))
