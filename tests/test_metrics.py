"""Metrics on fixed predictions, checked by hand."""

from labelwise.operators import metrics as M


def scored(spark):
    rows = list(zip("aaabbc", "aabbdc"))
    return spark.createDataFrame([("m", t, p, "golden") for t, p in rows],
                                 "model_version string, category string, prediction string, source string")


def test_hand_computed(spark):
    conf = M.confusion_counts(scored(spark), ["model_version"])
    f1 = {r["class"]: r["f1"] for r in M.per_class(conf, ["model_version"]).collect()}
    assert {k: round(v, 6) for k, v in f1.items()} == {"a": 0.8, "b": 0.5, "c": 1.0, "d": 0.0}
    s = M.summary(conf, ["model_version"]).first()
    assert round(s["accuracy"], 6) == 0.666667
    assert round(s["f1_macro"], 6) == 0.575
    assert round(s["f1_weighted"], 6) == 0.733333
    assert s["classes"] == 4


def test_null_prediction_counts_as_unknown(spark):
    df = spark.createDataFrame([("m", "a", None), ("m", "unknown", None)],
                               "model_version string, category string, prediction string")
    s = M.summary(M.confusion_counts(df, ["model_version"]), ["model_version"]).first()
    assert s["correct"] == 1


def test_slices_omit_empty(spark):
    slices = {r["slice"]: r for r in M.slice_summary(scored(spark), ["model_version"]).collect()}
    assert set(slices) == {"overall", "golden"}
    assert slices["overall"]["rows"] == 6


def test_champion_challenger_rules(spark):
    from labelwise.plans.evaluation import champion_challenger_decision
    rows = [("5", t, p) for t, p in zip("aabb", "abab")] + [("6", t, p) for t, p in zip("aabb", "abab")]
    df = spark.createDataFrame(rows, "model_version string, category string, prediction string")
    tie = {r["role"]: r["new_stage"] for r in champion_challenger_decision(df, "5", "6").collect()}
    assert tie == {"champion": "Archived", "challenger": "Production"}
    margin = {r["role"]: r["new_stage"] for r in champion_challenger_decision(df, "5", "6", 0.01).collect()}
    assert margin == {"champion": "Production", "challenger": "Staging"}
    unscored = {r["role"]: r["new_stage"] for r in champion_challenger_decision(df, "9", "6").collect()}
    assert unscored == {"champion": "Archived", "challenger": "Production"}
    stored = {r["role"]: (r["f1_macro"], r["new_stage"])
              for r in champion_challenger_decision(df, "5", "6", stored_champion_f1=0.9).collect()}
    assert stored["champion"] == (0.9, "Production") and stored["challenger"][1] == "Staging"


def test_gate_honours_zero_and_exact_floor(spark):
    from labelwise.plans.evaluation import gate
    df = spark.createDataFrame([("a", 0.5, 0.8), ("b", 0.5, 0.0)],
                               "model_version string, accuracy double, f1_weighted double")
    got = {r["model_version"]: r["decision"] for r in gate(df, 0.8).collect()}
    assert got == {"a": "Staging", "b": "not_registered"}
    assert {r["decision"] for r in gate(df, 0.0).collect()} == {"Staging"}
