"""Reruns, leftovers of crashed writes and first runs."""

import os
import shutil

from pyspark.sql import functions as F

from labelwise.functions.time import parse_iso
from labelwise.operators.features import term_statistics
from labelwise.plans import evaluation, modeling, monitoring, registry
from labelwise.plans.logs import copy_to_raw_zone
from labelwise.plans.training_data import build_training_set
from labelwise.session import finished_folders, write_once
from labelwise.sources.reports import append_metrics

GOLDEN = "example_id bigint, split string, text string, category string"


def test_leftovers_of_a_crashed_write_do_not_count(spark, tmp_root):
    rows = spark.createDataFrame([(1, "train", "x", "a"), (2, "test", "y", "b")], GOLDEN)
    os.makedirs(f"{tmp_root}/train/attempt=old/_temporary/0")
    open(f"{tmp_root}/train/attempt=old/_temporary/0/part-0.parquet", "w").close()
    os.makedirs(f"{tmp_root}/test/attempt=old")
    rows.limit(1).write.parquet(f"{tmp_root}/half")
    for name in os.listdir(f"{tmp_root}/half"):
        if name.startswith("part-"):
            shutil.copy(f"{tmp_root}/half/{name}", f"{tmp_root}/test/attempt=old/{name}")
    assert {r["split"]: r["written"] for r in copy_to_raw_zone(rows, tmp_root).collect()} == {"train": True, "test": True}
    assert {r["split"]: r["written"] for r in copy_to_raw_zone(rows, tmp_root).collect()} == {"train": False, "test": False}
    done = finished_folders(spark, f"{tmp_root}/*/attempt=*")
    assert spark.read.schema(GOLDEN).parquet(*done).count() == 2


def test_write_once(spark, tmp_root):
    rows = spark.range(3)
    assert write_once(spark, f"{tmp_root}/x", rows.write.parquet)
    assert not write_once(spark, f"{tmp_root}/x", rows.write.parquet)


def test_repeated_metric_run_replaces_its_rows(spark, tmp_root):
    rows = spark.createDataFrame([("n", 1.0), ("m", None)], "metric string, value double")
    for _ in range(2):
        assert append_metrics(rows, f"{tmp_root}/metrics", "endpoint-5-2024").count() == 2


def test_export_holds_every_parsed_row(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    # CSV does not tell an empty value from a missing one.
    columns = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("event_time", "text", "pred_label")] + ["text_len"]
    parsed = monitoring.capture_parse(spark, sf).select(columns)
    exported = monitoring.capture_export(spark, sf).select(columns)
    assert exported.exceptAll(parsed).count() == 0 and parsed.exceptAll(exported).count() == 0


def test_training_set_without_logs_is_the_curated_rows(spark, data_root, tmp_root):
    golden = spark.read.parquet(os.path.join(data_root, "sf0.001", "golden_examples.parquet"))
    golden.write.parquet(f"{tmp_root}/golden_examples.parquet")
    assert build_training_set(spark, tmp_root).count() == golden.count()


def test_registry_update_is_stored_and_keeps_null_aliases(spark, data_root):
    before = spark.read.parquet(os.path.join(data_root, "odd", "model_versions.parquet"))
    after = registry.registry_stage_update(spark, os.path.join(data_root, "odd"))
    assert after.count() == before.count()
    others = "model_name != 'ticket-router'"
    same = ["version_id", "model_name", "version", "stage", "aliases"]
    assert {str(r) for r in after.where(others).select(same).collect()} == {
        str(r) for r in before.where(others).select(same).collect()}


def test_run_lookup_takes_name_and_id_from_one_row(spark):
    versions = spark.createDataFrame(
        [(1, "v20240101-000000", None, 1), (2, "v9", "run-20240101-000000", 2)],
        "version_id bigint, data_version string, run_name string, created_at int")
    wanted = spark.createDataFrame([("v20240101-000000",)], "requested string")
    row = registry.find_evaluation_runs(versions, wanted).first()
    assert (row["run_name"], row["version_id"], row["rule"]) == (None, 1, "data_version")


def test_times_without_a_date_are_null(spark):
    rows = spark.createDataFrame([("T12:30:00",), ("12:30",), ("2024-01-02T03:04:05Z",)], "t string")
    assert [r[0] is None for r in rows.select(parse_iso(F.col("t"))).collect()] == [True, True, False]


def test_term_statistics_count_rows_once(spark):
    rows = spark.createDataFrame([("card card fee",), ("card",), (None,), ("",)], "text string")
    assert {tuple(r) for r in term_statistics(rows).select("term", "count", "df").collect()} == {
        ("card", 3, 2), ("fee", 1, 1)}


def test_batch_predictions_cover_the_test_rows(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    found = modeling.batch_predict(spark, sf, preset="baseline")
    assert found.where("prediction is null").count() == 0
    assert found.count() == build_training_set(spark, sf).where("split = 'test'").count()


def test_report_rows_are_read_back(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    assert evaluation.report_write(spark, sf).count() > 0
