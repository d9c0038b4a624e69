"""Readers and writers: CSV, snapshots, raw zone, baselines and JSON-lines logs.
All rows are made up for the tests."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from labelwise.plans.logs import copy_to_raw_zone, read_baseline
from labelwise.sources.csv import read_csv, write_csv
from labelwise.sources.logs import append_prediction_log, compact_prediction_log, scan_prediction_log
from labelwise.sources.snapshots import SnapshotNotFound, read_snapshot, write_snapshot
from labelwise.tables import LOG_SCHEMA

GOLDEN = "example_id bigint, split string, text string, category string"


def test_csv_keeps_awkward_text(spark, tmp_root):
    texts = ['a, b', 'say ""hi""', "line\nbreak", "  blanks  ", "NA", "emoji 😡", "tab\there", "“curly”"]
    df = spark.createDataFrame([(i, "train", t, "c") for i, t in enumerate(texts)], GOLDEN)
    write_csv(df, f"{tmp_root}/csv")
    back = {r["example_id"]: r["text"] for r in read_csv(spark, f"{tmp_root}/csv", GOLDEN).collect()}
    assert back == dict(enumerate(texts))


def test_csv_missing_folder_is_an_error(spark, tmp_root):
    with pytest.raises(Exception):
        read_csv(spark, f"{tmp_root}/nothing", GOLDEN).collect()


def test_snapshots(spark, tmp_root):
    root = f"{tmp_root}/snap"
    a = spark.createDataFrame([("train", "r1"), ("test", "r2")], "split string, row_id string")
    b = spark.createDataFrame([("train", "r3")], "split string, row_id string")
    write_snapshot(a, root, "v20240301-000000")
    write_snapshot(b, root, "v20240315-000000")
    assert {r["row_id"] for r in read_snapshot(spark, root, "latest").collect()} == {"r3"}
    assert {r["row_id"] for r in read_snapshot(spark, root, "v202403").collect()} == {"r3"}
    assert {r["row_id"] for r in read_snapshot(spark, root, "v20240301-000000").collect()} == {"r1", "r2"}
    write_snapshot(b, root, "v20240301-000000")
    assert [r["row_id"] for r in read_snapshot(spark, root, "v20240301-000000").collect()] == ["r3"]
    with pytest.raises(SnapshotNotFound):
        read_snapshot(spark, root, "v2023")


def test_raw_zone_copy_runs_once(spark, tmp_root):
    df = spark.createDataFrame([(1, "train", "x", "a"), (2, "test", None, "b"), (3, "train", "x", None)], GOLDEN)
    first = {r["split"]: (r["rows"], r["written"]) for r in copy_to_raw_zone(df, tmp_root).collect()}
    assert first == {"train": (2, True), "test": (1, True)}
    second = {r["split"]: r["written"] for r in copy_to_raw_zone(df, tmp_root).collect()}
    assert second == {"train": False, "test": False}
    assert spark.read.parquet(f"{tmp_root}/train").count() == 2


def test_baseline_by_extension(spark, tmp_root):
    df = spark.createDataFrame([("t", "c"), ("u", None)], "text string, category string")
    write_csv(df, f"{tmp_root}/b.CSV")
    df.write.parquet(f"{tmp_root}/b.pq")
    assert read_baseline(spark, f"{tmp_root}/b.CSV").count() == 2
    assert read_baseline(spark, f"{tmp_root}/b.pq").count() == 2
    with pytest.raises(ValueError):
        read_baseline(spark, f"{tmp_root}/b.txt")


def test_prediction_log_round_trip(spark, tmp_root):
    rows = spark.createDataFrame(
        [("r1", "2024-04-01 10:00:00.123456", "m", "5", "text", "a", "2024-04-01")],
        "request_id string, ts string, model_name string, model_version string, input_text string, "
        "predicted_category string, log_date string").withColumn("timestamp", F.to_timestamp("ts")).drop("ts")
    append_prediction_log(rows, f"{tmp_root}/log")
    back = scan_prediction_log(spark, f"{tmp_root}/log").first()
    assert back["log_date"] == "2024-04-01" and back["timestamp"].microsecond == 123456
    assert scan_prediction_log(spark, f"{tmp_root}/absent").count() == 0


def test_compacted_log_takes_a_fraction_of_the_disk(spark, tmp_root):
    """Made-up log lines."""
    rows = [(f"r{i}", None, "m", "1", f"text {i}", None, "2024-01-01", "f", i) for i in range(2000)]
    append_prediction_log(spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1), f"{tmp_root}/log")
    assert compact_prediction_log(spark, f"{tmp_root}/log", f"{tmp_root}/compact").count() == 2000
    before, after = (sum(f.stat().st_size for f in pathlib.Path(tmp_root, name).rglob("part-*")) for name in ("log", "compact"))
    assert 3 * after < before


def test_compaction_keeps_each_log_line_once(spark, tmp_root):
    """Made-up log lines: awkward texts, a line delivered twice, and equal texts on different lines."""
    texts = ["a\nb", "", "  ", None, "same", "same", "é\u2028x", "tail "]
    rows = [(f"r{i}", None if i == 3 else dt.datetime(2024, 1, 1, 2, 3, 4, 567891), "m", "1", text, None,
             f"2024-01-0{1 + i % 2}", f"f{i}", 1) for i, text in enumerate(texts)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    for _ in range(2):
        append_prediction_log(log.repartition(6), f"{tmp_root}/log")
    # What a crashed run leaves behind: some files, but no success marker.
    crashed = pathlib.Path(tmp_root, "compact", "attempt=1", "log_date=2024-01-01")
    crashed.mkdir(parents=True)
    (crashed / "part-0.json").write_text('{"request_id": "left over", "file_key": "f0", "line_no": 1}\n')

    want = sorted(map(tuple, log.collect()), key=str)
    for _ in range(2):
        found = compact_prediction_log(spark, f"{tmp_root}/log", f"{tmp_root}/compact")
        assert found.columns == log.columns
        assert sorted(map(tuple, found.collect()), key=str) == want
        assert len(found.inputFiles()) == 2

    small = compact_prediction_log(spark, f"{tmp_root}/log", f"{tmp_root}/tiny", file_bytes=1)
    assert sorted(map(tuple, small.collect()), key=str) == want
    assert len(small.inputFiles()) <= len(list(pathlib.Path(tmp_root, "log").glob("*/*.json")))


def test_command_line_lists_jobs():
    import subprocess
    import sys
    out = subprocess.run([sys.executable, "-m", "labelwise", "--list"], capture_output=True, text=True,
                         check=True).stdout
    names = {line.split(":")[0] for line in out.splitlines()}
    assert {"build_training_set", "monitor_report", "train_evaluate", "feedback_action"} <= names
