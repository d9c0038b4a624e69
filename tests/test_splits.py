"""Exact seeded splits against a brute-force version of the same rule."""

import hashlib
import math
from collections import Counter

import pytest

from labelwise.operators.splits import SplitError, assign_split, stratified_quotas, holdout_size


def brute_force(rows, seed=42, stratify=True):
    """rows: list of (id, cls).  Returns {index: split} following the documented rule."""
    n = len(rows)
    t = 0 if n <= 1 else math.ceil(n * 2 / 10)
    def key(i):
        rid = rows[i][0]
        return (hashlib.md5(f"{seed}:{rid}".encode()).hexdigest(), rid)
    if not stratify:
        order = sorted(range(n), key=key)
        return {i: ("train" if pos < n - t else "test") for pos, i in enumerate(order)}
    counts = Counter(c for _, c in rows)
    quotas = stratified_quotas(dict(counts))
    out = {}
    for c in counts:
        members = sorted([i for i in range(n) if rows[i][1] == c], key=key)
        for pos, i in enumerate(members):
            out[i] = "train" if pos < quotas[c] else "test"
    return out


def test_quota_example():
    assert stratified_quotas({"a": 10, "b": 6, "c": 4}) == {"a": 8, "b": 5, "c": 3}
    assert holdout_size(15, 0.2) == 3 and holdout_size(1, 0.2) == 0


def test_stratified_matches_brute_force(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else "d") for i in range(1, 240)]
    df = spark.createDataFrame(rows, "id bigint, cls string")
    got = {r["id"]: r["split"] for r in assign_split(df, "id", "cls").collect()}
    want = brute_force(rows)
    assert got == {rows[i][0]: s for i, s in want.items()}


def test_sizes_per_class(spark):
    rows = [(i, c) for i, c in enumerate(["a"] * 10 + ["b"] * 6 + ["c"] * 4)]
    df = spark.createDataFrame(rows, "id bigint, cls string")
    out = Counter((r["cls"], r["split"]) for r in assign_split(df, "id", "cls").collect())
    assert out == {("a", "train"): 8, ("a", "test"): 2, ("b", "train"): 5, ("b", "test"): 1,
                   ("c", "train"): 3, ("c", "test"): 1}


def test_adaptive_falls_back_to_random(spark):
    rows = [(i, c) for i, c in enumerate(["a"] * 5 + ["b"] * 3 + ["c"] * 2)]
    df = spark.createDataFrame(rows, "id bigint, cls string")
    out = assign_split(df, "id", "cls", strategy="adaptive").collect()
    assert {r["strategy"] for r in out} == {"random"}
    assert Counter(r["split"] for r in out) == {"train": 8, "test": 2}


def test_stratified_refuses_single_row_class(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id bigint, cls string")
    with pytest.raises(SplitError):
        assign_split(df, "id", "cls", strategy="stratified")


def test_single_row_goes_to_train(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, cls string")
    assert [r["split"] for r in assign_split(df, "id", None, strategy="random").collect()] == ["train"]


def test_independent_of_partitioning(spark):
    rows = [(i, "xy"[i % 2]) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, cls string")
    a = {r["id"]: r["split"] for r in assign_split(df.repartition(1), "id", "cls").collect()}
    b = {r["id"]: r["split"] for r in assign_split(df.repartition(13), "id", "cls").collect()}
    assert a == b and len(a) == 500


def test_copy_groups_keep_multiplicity(spark):
    # Twenty-five copies of one id in a class of thirty rows: the quota cuts the copy group.
    rows = [("dup", "a")] * 25 + [(f"u{i}", "a") for i in range(5)] + [(f"v{i}", "b") for i in range(10)]
    df = spark.createDataFrame(rows, "id string, cls string")
    out = assign_split(df, "id", "cls").collect()
    assert len(out) == 40
    per = Counter((r["cls"], r["split"]) for r in out)
    assert per[("a", "train")] == 24 and per[("a", "test")] == 6
    assert per[("b", "train")] == 8 and per[("b", "test")] == 2
    assert Counter(r["id"] for r in out)["dup"] == 25


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.integers(1, 4)), min_size=1, max_size=60),
       st.sampled_from(["stratified", "random", "adaptive"]))
def test_split_properties(spark, rows, strategy):
    # Each generated entry is one id of a class, repeated as exact copies.
    expanded = [(f"id{i}", cls) for i, (cls, copies) in enumerate(rows) for _ in range(copies)]
    counts = Counter(c for _, c in expanded)
    df = spark.createDataFrame(expanded, "id string, cls string")
    n = len(expanded)
    try:
        out = assign_split(df, "id", "cls", strategy=strategy).collect()
    except SplitError:
        assert strategy == "stratified"
        t = holdout_size(n, 0.2)
        assert min(counts.values()) < 2 or n - t < len(counts) or t < len(counts)
        return
    assert len(out) == n
    used = out[0]["strategy"]
    got = Counter((r["id"], r["split"]) for r in out)
    want_split = brute_force(expanded, stratify=(used == "stratified"))
    want = Counter((expanded[i][0], s) for i, s in want_split.items())
    assert got == want
    again = assign_split(df.repartition(5), "id", "cls", strategy=strategy).collect()
    assert Counter((r["id"], r["split"]) for r in again) == got


def test_null_class_is_refused(spark):
    df = spark.createDataFrame([(i, None if i == 3 else "ab"[i % 2]) for i in range(20)], "id bigint, cls string")
    with pytest.raises(SplitError):
        assign_split(df, "id", "cls", strategy="adaptive")
    assert len(assign_split(df, "id", None, strategy="random").collect()) == 20
