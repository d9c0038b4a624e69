"""Reports without reference SQL, checked on the sample warehouse against
brute-force computations, allowed error bounds or round trips."""

import datetime as dt
import json
import math
import os
from collections import Counter

import numpy as np
import pytest

from labelwise.operators.capture import parse_capture
from labelwise.plans import logs, monitoring, traffic
from labelwise.sources.csv import read_csv


def _object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_latency_percentiles_within_rank_error(spark, sf):
    raw = spark.read.parquet(f"{sf}/traffic_requests.parquet").where("latency_s is not null").collect()
    groups = {"ALL": sorted(r["latency_s"] for r in raw)}
    for r in raw:
        groups.setdefault(r["status"], []).append(r["latency_s"])
    out = {r["status"]: r for r in traffic.latency_percentiles(spark, sf).collect()}
    assert set(out) == set(groups)
    for status, values in groups.items():
        values = sorted(values)
        n = len(values)
        assert out[status]["requests"] == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = out[status][col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_texts_within_five_percent(spark, sf):
    raw = spark.read.parquet(f"{sf}/inference_log.parquet").collect()
    exact = {}
    for r in raw:
        ts = r["timestamp"]
        day = None if ts is None else ts.date()
        exact.setdefault(day, set())
        if r["input_text"] is not None:
            exact[day].add(r["input_text"])
    for r in logs.daily_distinct_texts_approx(spark, sf).collect():
        want = len(exact[r["day"]])
        assert abs(r["distinct_texts"] - want) <= 0.05 * want


def _window_rows(spark, sf):
    cutoff = dt.datetime(2024, 4, 30)
    lines = spark.read.parquet(f"{sf}/capture_lines.parquet")
    recent = lines.where(lines["file_modified"] >= cutoff)
    return [(r["event_time"], r["text"], len(r["text"]), r["pred_label"]) for r in parse_capture(recent).collect()]


def test_traffic_health_and_shares_match_brute_force(spark, sf):
    rows = _window_rows(spark, sf)
    n = len(rows)
    lengths = [p[2] for p in rows]
    row = monitoring.traffic_health(spark, sf).first()
    assert row["n"] == n
    assert math.isclose(row["empty_ratio"], sum(x == 0 for x in lengths) / n)
    assert math.isclose(row["short_ratio"], sum(x < 5 for x in lengths) / n)
    assert math.isclose(row["mean_len"], sum(lengths) / n)
    assert math.isclose(row["unknown_ratio"], sum(p[3] == "unknown" for p in rows) / n)
    shares = {r["pred_label"]: r["share"] for r in monitoring.pred_class_share(spark, sf).collect()}
    want = Counter(p[3] for p in rows)
    assert shares.keys() == want.keys()
    assert all(math.isclose(shares[k], c / n) for k, c in want.items())


def test_ks_on_the_sample_matches_numpy(spark, sf):
    current = np.array([p[2] for p in _window_rows(spark, sf)])
    golden = spark.read.parquet(f"{sf}/golden_examples.parquet").where("split = 'train'").collect()
    base = np.array([len(r["text"] or "") for r in golden])
    grid = np.union1d(base, current)
    fb = np.searchsorted(np.sort(base), grid, side="right") / len(base)
    fc = np.searchsorted(np.sort(current), grid, side="right") / len(current)
    d = float(np.max(np.abs(fb - fc)))
    row = monitoring.drift_ks(spark, sf).first()
    assert abs(row["statistic"] - d) < 1e-12
    steps = np.diff(grid.astype(float))
    w = float(np.sum(np.abs(fb - fc)[:-1] * steps))
    wrow = monitoring.drift_wasserstein(spark, sf).first()
    assert abs(wrow["distance"] - w) < 1e-9
    assert abs(wrow["normalized"] - w / max(base.std(), 0.001)) < 1e-9


def test_monitor_report_is_consistent(spark, sf, tmp_root):
    report = monitoring.monitor_report(spark, sf, out_dir=tmp_root).first()
    health = monitoring.traffic_health(spark, sf).first()
    summary = monitoring.drift_summary(spark, sf).first()
    for key in ["n", "empty_ratio", "short_ratio", "mean_len", "unknown_ratio"]:
        assert report[key] == health[key]
    for key in ["failed_tests", "total_tests", "drift_share", "dataset_drift"]:
        assert report[key] == summary[key]
    assert report["cutoff_utc"] == "2024-04-30T00:00:00Z" and report["lookback_hours"] == 24
    assert math.isclose(sum(report["pred_class_share"].values()), 1.0)
    metrics = monitoring.metrics_long(spark, sf, out_dir=tmp_root + "/m").collect()
    shares = [m for m in metrics if m["metric"] == "pred_class_share"]
    assert len(shares) == len(report["pred_class_share"])
    assert {m["metric"] for m in metrics} - {"pred_class_share"} <= {
        "n", "empty_ratio", "short_ratio", "mean_len", "unknown_ratio", "drift_share", "failed_tests"}
    export = read_csv(spark, f"{tmp_root}/current_csv", monitoring.PARSED_SCHEMA)
    assert export.count() == report["n"]


def test_legacy_parse_and_response_labels_match_brute_force(spark, sf):
    lines = spark.read.parquet(f"{sf}/capture_lines.parquet")
    legacy = {(r["file_key"], r["line_no"]): (r["event_time"], r["text"], r["pred_label"])
              for r in monitoring.capture_parse_legacy(spark, sf).collect()}
    for r in lines.collect():
        obj = _object(r["line"]) if r["line"].strip() else None
        key = (r["file_key"], r["line_no"])
        if obj is None:
            assert key not in legacy
            continue
        def data(side):
            node = obj.get(side)
            value = node.get("data") if isinstance(node, dict) else None
            if value is None:
                return ""
            return value if isinstance(value, str) else None
        raw_in, raw_out = data("endpointInput"), data("endpointOutput")
        if raw_in is None or raw_out is None:
            continue
        in_obj, out_obj = _object(raw_in), _object(raw_out)
        if in_obj is not None:
            inputs = in_obj.get("inputs")
            text = inputs[0] if isinstance(inputs, list) and inputs and isinstance(inputs[0], str) else None
        else:
            text = raw_in
        if out_obj is not None:
            preds = out_obj.get("predictions")
            label = preds[0] if isinstance(preds, list) and preds and isinstance(preds[0], str) else (
                "unknown" if not (isinstance(preds, list) and preds) else None)
        else:
            label = raw_out.strip() or "unknown"
        event = obj.get("eventTime") if isinstance(obj.get("eventTime"), str) else ""
        got = legacy[key]
        assert got[0] == event
        if text is not None:
            assert got[1] == text
        if label is not None:
            assert got[2] == label


def test_inference_log_write_round_trip(spark, sf, tmp_root):
    back = traffic.inference_log_write(spark, sf, log_root=tmp_root).collect()
    source = {r["seq"]: r for r in spark.read.parquet(f"{sf}/traffic_requests.parquet").collect()
              if r["status"] == "OK"}
    assert sorted(r["seq"] for r in back) == sorted(source)
    ids = [r["request_id"] for r in back]
    assert len(set(ids)) == len(ids)
    for r in back:
        s = source[r["seq"]]
        assert r["timestamp"] == s["sent_at"] and r["input_text"] == s["text"]
        assert r["log_date"] == s["sent_at"].strftime("%Y-%m-%d")
        if s["request_id"] is not None:
            assert r["request_id"] == s["request_id"]


def test_monitor_report_on_an_empty_window(spark, sf, tmp_root):
    later = "2031-01-01T00:00:00Z"
    report = monitoring.monitor_report(spark, sf, out_dir=tmp_root, as_of=later).first()
    assert report["n"] == 0 and report["total_tests"] == 0
    for key in ["empty_ratio", "short_ratio", "mean_len", "unknown_ratio", "pred_class_share",
                "failed_tests", "drift_share", "dataset_drift"]:
        assert report[key] is None
    assert report["cutoff_utc"] == "2030-12-31T00:00:00Z"
    assert monitoring.pred_class_share(spark, sf, as_of=later).count() == 0
    assert monitoring.drift_ks(spark, sf, as_of=later).first()["statistic"] is None


def test_train_evaluate_metrics_match_saved_predictions(spark, sf, tmp_root):
    from pyspark.sql import functions as F

    from labelwise.operators import metrics as M
    from labelwise.plans import modeling
    from labelwise.session import path_exists

    report = {r["slice"]: r for r in modeling.train_evaluate(spark, sf, out_dir=tmp_root).collect()}
    scored = spark.read.parquet(f"{tmp_root}/scored").withColumn("model_version", F.lit("x"))
    again = {r["slice"]: r for r in M.slice_summary(scored, ["model_version"]).collect()}
    assert set(report) == set(again) and "overall" in report
    for name, row in report.items():
        assert row["rows"] == again[name]["rows"]
        assert math.isclose(row["accuracy"], again[name]["accuracy"])
        assert math.isclose(row["f1_weighted"], again[name]["f1_weighted"])
    decision = report["overall"]["decision"]
    assert decision == ("Staging" if report["overall"]["f1_weighted"] >= 0.8 else "not_registered")
    assert path_exists(spark, f"{tmp_root}/registry") == (decision == "Staging")
    assert path_exists(spark, f"{tmp_root}/model/manifest")


def test_retrain_candidates_are_clean_feedback_of_retrain_days(spark, sf):
    from labelwise.plans import actions

    days = {r["day"] for r in actions.feedback_action(spark, sf).collect() if r["action"] == "retrain"}
    got = Counter((r["request_id"], r["file_key"], r["line_no"], r["corr_batch_key"], r["corr_line_no"])
                  for r in actions.retrain_candidates(spark, sf).collect())
    log = spark.read.parquet(f"{sf}/inference_log.parquet").collect()
    corr = spark.read.parquet(f"{sf}/correction_batches.parquet").collect()
    by_id = {}
    for c in corr:
        if c["request_id"] is not None:
            by_id.setdefault(c["request_id"], []).append(c)
    want = Counter()
    for r in log:
        if r["timestamp"] is None or r["timestamp"].date() not in days or r["request_id"] not in by_id:
            continue
        for c in by_id[r["request_id"]]:
            label = c["corrected_category"] if c["corrected_category"] is not None else c["category"]
            if r["input_text"] is None or label is None or not any(not ch.isspace() for ch in r["input_text"]):
                continue
            want[(r["request_id"], r["file_key"], r["line_no"], c["batch_key"], c["line_no"])] += 1
    assert got == want


def test_correction_latency_within_rank_error(spark, sf):
    log = spark.read.parquet(f"{sf}/inference_log.parquet").collect()
    corr = spark.read.parquet(f"{sf}/correction_batches.parquet").collect()
    received = {}
    for c in corr:
        if c["request_id"] is not None:
            received.setdefault(c["request_id"], []).append(c["received_at"])
    first = {}
    for r in log:
        if r["timestamp"] is None or r["request_id"] not in received:
            continue
        later = [t for t in received[r["request_id"]] if t >= r["timestamp"]]
        if later:
            key = (r["file_key"], r["line_no"], r["model_version"], r["timestamp"])
            first[key] = (min(later) - r["timestamp"]).total_seconds() / 3600.0
    groups = {}
    for (_, _, version, _), hours in first.items():
        groups.setdefault(version, []).append(hours)
    out = {r["model_version"]: r for r in logs.correction_latency(spark, sf).collect()}
    assert set(out) == set(groups)
    for version, values in groups.items():
        values = sorted(values)
        n = len(values)
        assert out[version]["corrected"] == n
        for q, col in [(0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")]:
            v = out[version][col]
            close = [i for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert close and min(close) + 1 - 0.01 * n - 1 <= q * n <= max(close) + 1 + 0.01 * n + 1
