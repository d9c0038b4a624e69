"""Registry rules on a made-up registry."""

import datetime as dt

from labelwise.plans.registry import apply_stage_decision, serving_versions

SCHEMA = ("version_id bigint, model_name string, version int, stage string, aliases array<string>, "
          "champion_tag string, data_version string, run_name string, created_at timestamp")
T = dt.datetime(2024, 1, 1)


def registry(spark):
    return spark.createDataFrame([
        (1, "a", 1, "Production", [], None, "v1", "r1", T), (2, "a", 2, None, ["chempion"], None, "v2", "r2", T),
        (3, "b", 1, "Prod", [], " YES ", "v3", "r3", T), (4, "b", 2, "Prod", [], None, "v4", "r4", T),
        (5, "c", 1, None, [], "True", "v5", "r5", T), (6, "d", 1, "Staging", None, "false", "v6", "r6", T)],
        SCHEMA)


def test_serving_rules(spark):
    best, missing = serving_versions(registry(spark))
    got = {r["model_name"]: (r["version"], r["rule"]) for r in best.collect()}
    assert got == {"a": (2, "alias"), "b": (2, "stage"), "c": (1, "tag")}
    assert [r["model_name"] for r in missing.collect()] == ["d"]


def test_stage_update_is_idempotent(spark):
    reg = registry(spark).withColumnRenamed("model_name", "model_name")
    decision = spark.createDataFrame([("1", "champion", "Archived"), ("2", "challenger", "Production")],
                                     "model_version string, role string, new_stage string")
    once = apply_stage_decision(reg, decision, model_name="a")
    rows = {r["version_id"]: (r["stage"], r["aliases"]) for r in once.collect()}
    assert rows[1] == ("Archived", []) and rows[2] == ("Production", ["chempion", "champion"])
    assert rows[3] == ("Prod", [])
    full = once.join(reg.select("version_id", "champion_tag", "data_version", "run_name", "created_at"),
                     "version_id")
    twice = apply_stage_decision(full, decision, model_name="a")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
