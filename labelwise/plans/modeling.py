"""Feature, training, scoring and evaluation jobs for the ticket classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise import params
from labelwise.functions.text import tokens
from labelwise.functions.time import utc_date
from labelwise.operators import features as feat
from labelwise.operators import metrics as M
from labelwise.operators import model as mdl
from labelwise.plans.evaluation import gate
from labelwise.plans.training_data import prepare_training_rows, training_frame, training_set
from labelwise.session import fresh_dir
from labelwise.sources.reports import append_report
from labelwise.sources.snapshots import read_snapshot, write_snapshot
from labelwise.tables import read_table

VOCABULARY_SIZE = 1_000


def vocabulary(spark: SparkSession, tables: str, max_features: int = VOCABULARY_SIZE) -> DataFrame:
    """The most frequent terms of the training rows, with count, df and rank."""
    return feat.vocabulary(training_frame(spark, tables), max_features)


def tfidf(spark: SparkSession, tables: str, max_features: int = VOCABULARY_SIZE) -> DataFrame:
    """L2-normalized TF-IDF weights of the test rows over the training vocabulary, long format."""
    data = training_set(spark, tables).checkpoint()
    train_rows, _ = prepare_training_rows(data.where(F.col("split") == "train"))
    n = train_rows.count()
    vocab = feat.vocabulary(train_rows, max_features)
    test = data.where(F.col("split") == "test")
    return feat.tfidf_long(test, vocab, n)


def fit_and_save(rows: DataFrame, preset: str, out_dir: str,
                 data_version: str | None = None) -> tuple:
    """Train on ``rows``, save the model with its manifest, and return (model, manifest)."""
    rows = rows.checkpoint()
    n = rows.count()
    model = mdl.train(rows, preset)
    manifest = mdl.describe(model, mdl.PRESETS[preset], data_version, n)
    mdl.save_model(model, out_dir, manifest)
    return mdl.load_model(out_dir)


def train_classifier(spark: SparkSession, tables: str, preset: str = "feedback",
                     model_dir: str | None = None) -> DataFrame:
    """Fit the classifier on the training rows, save it, and report its training fit."""
    out = model_dir or fresh_dir(spark, "model")
    rows = training_frame(spark, tables)
    model, manifest = fit_and_save(rows, preset, out, params.DATA_VERSION)
    scored = mdl.predict(model, rows)
    fit = M.summary(M.confusion_counts(scored, []), [])
    return fit.select(F.lit(manifest["classes"]).cast("bigint").alias("classes"),
                      F.lit(manifest["terms"]).cast("bigint").alias("terms"),
                      F.lit(manifest["rows"]).cast("bigint").alias("rows"),
                      F.col("f1_weighted").alias("train_f1_weighted"))


def batch_predict(spark: SparkSession, tables: str, preset: str = "feedback",
                  model_dir: str | None = None) -> DataFrame:
    """The trained model's label for every test row of the training set."""
    out = model_dir or fresh_dir(spark, "model")
    data = training_set(spark, tables).checkpoint()
    train_rows, _ = prepare_training_rows(data.where(F.col("split") == "train"))
    model, _ = fit_and_save(train_rows, preset, out, params.DATA_VERSION)
    test = data.where(F.col("split") == "test").select("row_id", "text")
    return mdl.predict(model, test).select("row_id", "text", "prediction")


def replay_outcomes(scored: DataFrame) -> DataFrame:
    """Per class, what a new model's ``prediction`` fixes and breaks among corrected predictions."""
    wrong, right_now = F.col("is_misclassified"), F.col("prediction").eqNullSafe(F.col("category"))
    counts = scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(wrong).alias("wrong_before"),
        F.count_if(wrong & right_now).alias("fixed"), F.count_if(~wrong & ~right_now).alias("broken"))
    return counts.withColumn("wrong_after", F.col("wrong_before") - F.col("fixed") + F.col("broken"))


def replay_feedback(spark: SparkSession, tables: str, preset: str = "feedback",
                    model_dir: str | None = None) -> DataFrame:
    """Retrain, then replay the corrected predictions held out for testing through the new model."""
    out = model_dir or fresh_dir(spark, "model")
    data = training_set(spark, tables).checkpoint()
    train_rows, _ = prepare_training_rows(data.where(F.col("split") == "train"))
    model, _ = fit_and_save(train_rows, preset, out, params.DATA_VERSION)
    held_out = data.where((F.col("split") == "test") & (F.col("source") == "feedback"))
    return replay_outcomes(mdl.predict(model, held_out.select("text", "category", "is_misclassified")))


def train_evaluate(spark: SparkSession, tables: str, out_dir: str | None = None,
                   preset: str = "feedback", version: str = params.DATA_VERSION,
                   parent_run: str = params.PARENT_RUN,
                   floor: float = params.QUALITY_FLOOR) -> DataFrame:
    """Train on a data version, score its test split, report slices and apply the gate.

    Writes the snapshot, the model and manifest, the scored test rows, the
    metrics (by data version and parent run) and, past the gate, a registry entry.
    """
    root = out_dir or fresh_dir(spark, "train-evaluate")
    write_snapshot(training_set(spark, tables), f"{root}/snapshots", version)
    data = read_snapshot(spark, f"{root}/snapshots", "latest")
    train_rows, _ = prepare_training_rows(data.where(F.col("split") == "train"))
    model, _ = fit_and_save(train_rows, preset, f"{root}/model", version)
    test = data.where(F.col("split") == "test").select("row_id", "text", "category", "source")
    mdl.predict(model, test.withColumn("text", F.coalesce("text", F.lit("")))) \
        .write.parquet(f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored").withColumn("model_version", F.lit(version))
    slices = M.slice_summary(scored, ["model_version"])
    overall = gate(M.summary(M.confusion_counts(scored, ["model_version"]), ["model_version"]), floor)
    decision = overall.select("decision").first()["decision"]
    report = slices.select("slice", "rows", "accuracy", "f1_weighted", F.lit(decision).alias("decision"))
    append_report(report, f"{root}/metrics", {"data_version": version, "parent_run": parent_run})
    if decision == "Staging":
        spark.createDataFrame([(params.MODEL_NAME, version, parent_run, "Staging")],
                              "model_name string, data_version string, run_name string, stage string") \
            .write.mode("append").json(f"{root}/registry")
    return report


def vocabulary_drift(spark: SparkSession, tables: str, max_features: int = 50_000) -> DataFrame:
    """Per UTC day of the log: request tokens, those outside the training vocabulary, and the share.

    The vocabulary (at most ``max_features`` terms) is broadcast into the token
    lookup, so log tokens are never shuffled by term; only per-day counts are.
    Undated rows form a null day.
    """
    vocab = feat.vocabulary(training_frame(spark, tables), max_features).select(
        "term", F.lit(True).alias("_known"))
    log = read_table(spark, tables, "inference_log")
    toks = log.select(utc_date(F.col("timestamp")).alias("day"),
                      F.explode(tokens(F.col("input_text"))).alias("term"))
    looked_up = toks.join(F.broadcast(vocab), "term", "left")
    out = looked_up.groupBy("day").agg(F.count(F.lit(1)).alias("tokens"),
                                       F.count_if(F.col("_known").isNull()).alias("unknown_tokens"))
    return out.withColumn("unknown_share", F.col("unknown_tokens") / F.col("tokens"))
