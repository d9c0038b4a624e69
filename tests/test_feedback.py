"""Feedback rows: joins, weights, cleaning, union.  All rows are made up for the tests."""

import datetime as dt

from labelwise.operators import feedback as fb

LOG = "request_id string, input_text string, predicted_category string, file_key string, line_no int"
CORR = ("request_id string, category string, corrected_category string, batch_key string, "
        "line_no int, received_at timestamp")
T0 = dt.datetime(2024, 3, 1)


def test_normalize_chooses_per_row(spark):
    corr = spark.createDataFrame([
        ("r1", "a", None, "b1", 1, T0), ("r2", None, "b", "b1", 2, T0),
        ("r3", "a", "c", "b1", 3, T0), ("r4", None, None, "b1", 4, T0)], CORR)
    got = {r["request_id"]: r["true_category"] for r in fb.normalize_corrections(corr).collect()}
    assert got == {"r1": "a", "r2": "b", "r3": "c", "r4": None}


def test_one_inference_two_corrections(spark):
    log = spark.createDataFrame([("r1", "text", "a", "f", 1), (None, "x", "a", "f", 2)], LOG)
    corr = fb.normalize_corrections(spark.createDataFrame([
        ("r1", "a", None, "b1", 1, T0), ("r1", "b", None, "b2", 1, T0 + dt.timedelta(hours=1)),
        (None, "a", None, "b3", 1, T0)], CORR))
    assert fb.feedback_join(log, corr).count() == 2
    latest = fb.feedback_join(log, corr, latest_only=True).collect()
    assert [(r["true_category"], r["corr_batch_key"]) for r in latest] == [("b", "b2")]


def test_latest_ties_by_batch_then_line(spark):
    corr = fb.normalize_corrections(spark.createDataFrame([
        ("r1", "a", None, "b1", 9, T0), ("r1", "b", None, "b2", 1, T0),
        ("r1", "c", None, "b2", 2, T0), ("r1", "c", None, "b2", 2, T0)], CORR))
    row = fb.latest_corrections(corr).collect()
    assert len(row) == 1 and row[0]["true_category"] == "c"


def test_weights_and_clean(spark):
    log = spark.createDataFrame([("r1", "some text", "a", "f", 1), ("r2", None, None, "f", 2)], LOG)
    corr = fb.normalize_corrections(spark.createDataFrame([
        ("r1", "a", None, "b", 1, T0), ("r1", "b", None, "b", 2, T0), ("r1", None, None, "b", 3, T0),
        ("r2", "a", None, "b", 4, T0)], CORR))
    weights = fb.feedback_weights(fb.feedback_join(log, corr))
    got = sorted((r["corr_line_no"], r["sample_weight"], r["is_misclassified"]) for r in weights.collect())
    assert got == [(1, 1.0, False), (2, 2.0, True), (3, 2.0, True), (4, 2.0, True)]
    kept = sorted(r["corr_line_no"] for r in fb.feedback_clean(weights).collect())
    assert kept == [1, 2]


def test_clean_treats_unicode_blanks_as_blank(spark):
    rows = spark.createDataFrame(
        [(" \t\n 　", "a"), ("  x  ", "a"), ("", "a"), (" ", "a")], "text string, category string")
    kept = [r["text"] for r in fb.feedback_clean(rows).collect()]
    assert kept == ["  x  "]


def test_union_fills_missing_columns(spark):
    golden = fb.golden_tag(spark.createDataFrame([(1, "train", None, None)],
                                                 "example_id bigint, split string, text string, category string"))
    feedback = spark.createDataFrame([("r1", "t", "a", "feedback", 2.0, True)],
                                     "request_id string, text string, category string, source string, "
                                     "sample_weight double, is_misclassified boolean")
    rows = {r["source"]: r for r in fb.union_sources(golden, feedback).collect()}
    assert rows["golden"]["request_id"] is None and rows["golden"]["sample_weight"] == 1.0
    assert rows["feedback"]["example_id"] is None and rows["feedback"]["split"] is None
