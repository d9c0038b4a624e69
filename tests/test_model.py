"""Classifier training: the smoke floor, a NumPy check of the objective, and a save/load round trip."""

import pickle

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from labelwise.operators import logistic
from labelwise.operators import metrics as M
from labelwise.operators import model as mdl
from labelwise.plans import modeling
from labelwise.plans.training_data import training_frame, training_set

# Six made-up tickets in three classes; one class carries weight 2.
SMOKE = [("cannot log in to my account", "login", 1.0), ("password reset link broken", "login", 1.0),
         ("refund for double charge", "billing", 2.0), ("invoice shows wrong amount", "billing", 2.0),
         ("parcel never arrived", "delivery", 1.0), ("courier lost my package", "delivery", 1.0)]


def smoke_rows(spark):
    return spark.createDataFrame(SMOKE, "text string, category string, sample_weight double")


def weighted_f1(model, rows):
    scored = mdl.predict(model, rows)
    return M.summary(M.confusion_counts(scored, []), []).first()["f1_weighted"]


def test_fit_reaches_floor_unweighted_and_weighted(spark):
    rows = smoke_rows(spark)
    assert weighted_f1(mdl.train(rows, "baseline"), rows) >= 0.70
    assert weighted_f1(mdl.train(rows, "feedback"), rows) >= 0.70
    assert weighted_f1(mdl.train(rows, "balanced"), rows) >= 0.70


def test_replay_counts_fixed_and_broken_predictions(spark):
    rows = [("login", True, "login"), ("login", True, "billing"), ("login", False, "login"),
            ("login", False, "billing"), ("login", False, "billing"), ("delivery", True, "delivery")]
    scored = spark.createDataFrame(rows, "category string, is_misclassified boolean, prediction string")
    assert {tuple(r) for r in modeling.replay_outcomes(scored).collect()} == {
        ("login", 5, 2, 1, 2, 3), ("delivery", 1, 1, 1, 0, 0)}
    assert modeling.replay_outcomes(scored.limit(0)).count() == 0


def test_replay_scores_the_held_out_feedback_rows(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = modeling.replay_feedback(spark, tables).collect()
    held_out = training_set(spark, tables).where("split = 'test' AND source = 'feedback'")
    assert {(r.category, r.rows, r.wrong_before) for r in found} == {
        tuple(r) for r in held_out.groupBy("category").agg(F.count("*"), F.count_if("is_misclassified")).collect()}
    assert all(r.wrong_after == r.wrong_before - r.fixed + r.broken for r in found)


def test_objective_matches_numpy(spark):
    rows = smoke_rows(spark)
    preset = mdl.Preset("check", 100, 2.0, 500, "sample", tol=1e-10)
    model = mdl.train(rows, preset)
    feats = model.stages[0].transform(rows).select(vector_to_array("features").alias("x"),
                                                  "category", "sample_weight").collect()
    labels = model.stages[2].getLabels()
    X = np.array([r["x"] for r in feats])
    y = np.array([labels.index(r["category"]) for r in feats])
    w = np.array([r["sample_weight"] for r in feats])
    lr = model.stages[1]
    W = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()

    def grad(Wm, bv):
        z = X @ Wm.T + bv
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        p[np.arange(len(y)), y] -= 1.0
        g = (w[:, None] * p)
        return preset.C * g.T @ X + Wm, preset.C * g.sum(axis=0)

    gW, gb = grad(W, b)
    # At the optimum the gradient of C * weighted log-loss + ||W||^2 / 2 vanishes.
    assert np.abs(gW).max() < 1e-3 and np.abs(gb - gb.mean()).max() < 1e-3


def test_training_converges_in_few_passes(spark, data_root):
    rows = training_frame(spark, f"{data_root}/sf0.001").checkpoint()
    model = mdl.train(rows, "balanced")
    assert mdl.describe(model, mdl.PRESETS["balanced"], None, 0)["iterations"] <= 60
    assert weighted_f1(model, rows) >= 0.70


def test_rare_terms_are_fitted_after_common_ones(spark, monkeypatch):
    rows = smoke_rows(spark).checkpoint()
    preset = mdl.Preset("check", 100, 2.0, 500, "sample", tol=1e-10)
    at_once = mdl.train(rows, preset).stages[1].coefficientMatrix.toArray()
    monkeypatch.setattr(logistic, "COMMON_TERMS", 5)
    assert np.abs(mdl.train(rows, preset).stages[1].coefficientMatrix.toArray() - at_once).max() < 1e-3


def test_single_precision_passes_add_up_in_double_precision():
    rng, terms, classes = np.random.default_rng(1), 30, 4
    held = [sorted(rng.choice(terms, 5, replace=False).tolist()) for _ in range(900)]
    batch = pa.RecordBatch.from_pydict({
        "indices": pa.array(held, pa.list_(pa.int32())), "values": pa.array(rng.random((900, 5)).tolist(), pa.list_(pa.float64())),
        "label": rng.integers(0, classes, 900), "weight": rng.random(900)})
    blocks = [pickle.loads(b["block"][0].as_py()) for b in logistic._blocks([batch], terms)]
    at = rng.normal(size=(terms + 1, classes))
    (_, (loss, _, exact)), = logistic._gradient(blocks, at, terms, 1)
    (_, (single_loss, _, single)), = logistic._gradient(blocks, at.astype(np.float32), terms, 1)
    assert single.dtype == np.float64 and np.abs(single - exact).max() < 1e-4 and abs(single_loss / loss - 1) < 1e-6


def test_save_load_round_trip(spark, tmp_root):
    rows = smoke_rows(spark)
    model = mdl.train(rows, "baseline")
    mdl.save_model(model, f"{tmp_root}/m", {"preset": "baseline"})
    loaded, manifest = mdl.load_model(f"{tmp_root}/m")
    a = [r["prediction"] for r in mdl.predict(model, rows).orderBy("text").collect()]
    b = [r["prediction"] for r in mdl.predict(loaded, rows).orderBy("text").collect()]
    assert a == b and manifest == {"preset": "baseline"}
    unknown = spark.createDataFrame([("zzzz qqqq",)], "text string")
    assert mdl.predict(loaded, unknown).first()["prediction"] in {"login", "billing", "delivery"}
