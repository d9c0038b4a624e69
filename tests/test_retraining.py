"""Numbered commits, the stored registry, and retraining that ends in a served model."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from labelwise.plans import retraining
from labelwise.plans.training_data import daily_refresh
from labelwise.sources.commits import CommitLog
from labelwise.sources.model_registry import ModelNotSaved, ModelRegistry
from labelwise.sources.snapshots import read_snapshot, write_snapshot
from labelwise.tables import LOG_SCHEMA

GOLDEN = "example_id bigint, split string, text string, category string"


def golden_rows(spark):
    """Made-up curated examples: three classes with words of their own, and two rows without a value."""
    words = {"card": "card lost stolen", "fee": "fee charge refund", "login": "login password reset"}
    rows = [(f"{text} {i % 4}", label) for i in range(8) for label, text in words.items()]
    rows += [(None, "card"), ("fee charge", None)]
    return spark.createDataFrame([(i, "test" if i % 5 == 0 else "train", *r) for i, r in enumerate(rows)], GOLDEN)


def test_parallel_writers_lose_no_commit(spark, tmp_root):
    def add(writer):
        log = CommitLog(spark, tmp_root)
        count = lambda: {"writer": writer, "count": next((e["count"] for e in log.newest_first()), 0) + 1}
        return [log.append(count) for _ in range(5)]

    with ThreadPoolExecutor(6) as pool:
        numbers = sum(pool.map(add, range(6)), [])
    log = CommitLog(spark, tmp_root)
    assert sorted(numbers) == list(range(1, 31)) and log.last() == 30
    assert [log.entry(n)["count"] for n in range(1, 31)] == list(range(1, 31))
    assert log.append(lambda: None) is None and CommitLog(spark, tmp_root + "/new").last() == 0


def test_parallel_snapshots_are_all_readable(spark, tmp_root):
    def write(i):
        write_snapshot(spark.createDataFrame([("train", i)], "split string, i int"), tmp_root, f"v{i}")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    assert [read_snapshot(spark, tmp_root, f"v{i}").first()["i"] for i in range(4)] == [0, 1, 2, 3]
    newest = CommitLog(spark, tmp_root).newest()["version"]
    assert read_snapshot(spark, tmp_root).first()["version"] == newest


def test_registrations_decide_on_scores_then_versions(spark, tmp_root):
    registry = ModelRegistry(spark, tmp_root)
    stages = [registry.register("m", macro_f1=f1)["stage"] for f1 in (None, float("nan"), 0.5, 0.4, 0.5, None)]
    assert stages == ["Production", "Production", "Production", "Staging", "Production", "Staging"]
    registry.register("other", macro_f1=0.1)
    rows = {r["version_id"]: r for r in ModelRegistry(spark, tmp_root).versions().collect()}
    assert [rows[i]["stage"] for i in range(1, 8)] == [
        "Archived", "Archived", "Archived", "Staging", "Production", "Staging", "Production"]
    assert [i for i, r in rows.items() if "champion" in r["aliases"]] == [5, 7]
    assert [rows[i]["commit"] for i in range(1, 8)] == list(range(1, 8))


def test_first_run_then_retraining_then_scoring(spark, tmp_root):
    golden_rows(spark).write.parquet(f"{tmp_root}/golden_examples.parquet")
    first = retraining.first_training_run(spark, tmp_root, f"{tmp_root}/out").first()
    assert (first["version"], first["stage"], first["train_rows"], first["test_rows"]) == (1, "Production", 20, 6)
    assert first["scored_rows"] == 5 and first["macro_f1"] > 0.5

    again = retraining.retrain(spark, tmp_root, f"{tmp_root}/out")
    assert again.version["version"] == 2 and again.version["stage"] == "Production"
    log = [("r1", None, "m", "1", "card stolen", "fee", "d", "f", 1), ("r1", None, "m", "1", "card stolen", "fee", "d", "f", 1),
           ("r2", None, "m", "1", None, None, "d", "f", 2)]
    spark.createDataFrame(log, LOG_SCHEMA).write.parquet(f"{tmp_root}/inference_log.parquet")
    scored = {r["line_no"]: r for r in retraining.rescore_log(spark, tmp_root, again.registry).collect()}
    assert (scored[1]["model_version"], scored[1]["logged_category"], scored[1]["prediction"]) == ("2", "fee", "card")
    assert scored[2]["prediction"] is not None and len(scored) == 2

    again.registry.register("ticket-router", macro_f1=1.0)
    with pytest.raises(ModelNotSaved):
        retraining.rescore_log(spark, tmp_root, again.registry)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        retraining.first_training_run(spark, f"{tmp_root}/nothing", f"{tmp_root}/out2")


def test_a_registry_table_is_taken_over_once(spark, tmp_root):
    table = spark.createDataFrame([(4, "m", 2, "Production", ["champion", "x"], None)],
                                  "version_id bigint, model_name string, version int, stage string, aliases array<string>, macro_f1 double")
    registry = ModelRegistry(spark, tmp_root)
    for _ in range(2):
        registry.start_from(table)
    new = registry.register("m", macro_f1=0.0)
    assert (new["version"], new["version_id"], new["stage"], new["commit"]) == (3, 5, "Production", 2)
    old = registry.versions().where("version_id = 4").first()
    assert (old["stage"], old["aliases"], old["macro_f1"]) == ("Archived", ["x"], None)


def test_daily_refresh_without_a_log(spark, tmp_root):
    golden_rows(spark).write.parquet(f"{tmp_root}/golden_examples.parquet")
    kept = daily_refresh(spark, tmp_root, f"{tmp_root}/out")
    assert kept.count() == golden_rows(spark).where("text is not null and category is not null").select("text").distinct().count()
