"""Retraining that ends in a served model, and scoring with the models it saved."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise import params
from labelwise.operators import feedback as fb
from labelwise.operators import metrics as M
from labelwise.operators import model as mdl
from labelwise.plans.modeling import fit_and_save
from labelwise.plans.registry import serving_versions
from labelwise.plans.training_data import corrections_normalize, curated_rows, prepare_training_rows, training_set
from labelwise.session import fresh_dir, use_utc
from labelwise.sources.model_registry import VERSION_SCHEMA, ModelRegistry
from labelwise.sources.snapshots import read_snapshot, write_snapshot
from labelwise.tables import LOG_SCHEMA, read_log_table, read_table


@dataclass
class Retraining:
    """What a run stored: the training set, the scored test rows and the registered version."""

    registry: ModelRegistry
    data: DataFrame
    scored: DataFrame
    version: dict


def retrain(spark: SparkSession, tables: str, root: str, preset: str = "balanced",
            data_version: str = params.DATA_VERSION, model_name: str = params.MODEL_NAME) -> Retraining:
    """Build and store the training set, train on it, score its test rows and register the model.

    The prediction log, the corrections and the registry may not exist yet; each then counts
    as empty.  Missing curated examples are an error.  The registry below ``root`` starts from
    the ``model_versions`` table and keeps its own state from then on.
    """
    registry = ModelRegistry(spark, f"{root}/registry")
    registry.start_from(read_log_table(spark, tables, "model_versions", VERSION_SCHEMA))
    write_snapshot(training_set(spark, tables), f"{root}/snapshots", data_version)
    data = read_snapshot(spark, f"{root}/snapshots", data_version)
    run = f"{root}/runs/{uuid.uuid4().hex}"
    train_rows, _ = prepare_training_rows(data.where("split = 'train'"))
    model, _ = fit_and_save(train_rows, preset, f"{run}/model", data_version)
    test = data.where("split = 'test' and category is not null")
    mdl.predict(model, test.select("row_id", F.coalesce("text", F.lit("")).alias("text"), "category", "source")) \
        .write.parquet(f"{run}/scored")
    scored = spark.read.parquet(f"{run}/scored")
    scores = M.summary(M.confusion_counts(scored, []), []).first()
    version = registry.register(model_name, data_version=data_version, model_path=f"{run}/model",
                                macro_f1=scores and scores["f1_macro"], weighted_f1=scores and scores["f1_weighted"])
    return Retraining(registry, data, scored, version)


def retrain_and_promote(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Retrain on curated data and feedback, challenge the serving model, and return the stored registry."""
    done = retrain(spark, tables, out_dir or fresh_dir(spark, "retraining"))
    return done.registry.versions().select("version_id", "model_name", "version", "stage", "aliases", "data_version",
                                           "macro_f1", "weighted_f1")


def first_training_run(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Day one of an installation: train on whatever exists, and report the first champion."""
    done = retrain(spark, tables, out_dir or fresh_dir(spark, "first-training"))
    sides = done.data.agg(*(F.count_if(F.col("split") == s).alias(f"{s}_rows") for s in ("train", "test")))
    new = done.version
    return sides.select(F.lit(new["model_name"]).alias("model_name"), F.lit(new["version"]).alias("version"),
                        F.lit(new["stage"]).alias("stage"), "train_rows", "test_rows",
                        F.lit(done.scored.count()).cast("bigint").alias("scored_rows"),
                        F.lit(new["macro_f1"]).cast("double").alias("macro_f1"))


def rescore_log(spark: SparkSession, tables: str, registry: ModelRegistry,
                model_name: str = params.MODEL_NAME) -> DataFrame:
    """Answer every line of the prediction log with the saved model of the version that serves.

    Lines equal in file_key and line_no count once.  A null text is scored as an empty one.
    """
    served = serving_versions(registry.versions())[0].where(F.col("model_name") == model_name).first()
    if served is None:
        raise LookupError(f"no version of {model_name!r} can serve")
    model, _ = registry.load(model_name, served["version"])
    lines = read_table(spark, tables, "inference_log").dropDuplicates(["file_key", "line_no"])
    scored = mdl.predict(model, lines.select("file_key", "line_no", F.col("predicted_category").alias("logged_category"),
                                             F.coalesce("input_text", F.lit("")).alias("text")))
    return scored.select("file_key", "line_no", F.lit(str(served["version"])).alias("model_version"),
                         "logged_category", "prediction")


BACKTEST_MONTHS = ("2024-02-01", "2024-03-01", "2024-04-01")


def retraining_backtest(spark: SparkSession, tables: str, months: tuple[str, ...] = BACKTEST_MONTHS, preset: str = "feedback",
                        out_dir: str | None = None) -> DataFrame:
    """Would a model retrained when a month began have answered it better than the one that served?

    The model knows the curated train rows and the corrected predictions whose request and
    correction both came before the month.  It answers the month's requests whose latest
    correction has a label.  Each month's scored rows are stored.
    """
    use_utc(spark)
    root = out_dir or fresh_dir(spark, "backtest")
    log = read_log_table(spark, tables, "inference_log", LOG_SCHEMA)
    corrections = corrections_normalize(spark, tables)
    latest = fb.latest_corrections(corrections).where(F.col("true_category").isNotNull()).select("request_id", "true_category")
    golden = curated_rows(spark, tables).where("split = 'train'").select(*fb.TRAINING_COLUMNS)
    reports = []
    for month in months:
        start = F.lit(month).cast("timestamp")
        known = fb.feedback_join(log.where(F.col("timestamp") < start), corrections.where(F.col("received_at") < start))
        rows, _ = prepare_training_rows(golden.unionByName(fb.feedback_clean(fb.feedback_weights(known)).select(*fb.TRAINING_COLUMNS)))
        model, manifest = fit_and_save(rows, preset, f"{root}/models/{month}", month)
        asked = log.where((F.col("timestamp") >= start) & (F.col("timestamp") < F.add_months(F.lit(month).cast("date"), 1).cast("timestamp")))
        answered = mdl.predict(model, asked.join(latest, "request_id").select(
            "file_key", "line_no", F.coalesce("input_text", F.lit("")).alias("text"), "predicted_category", "true_category"))
        answered.write.parquet(f"{root}/scored/{month}")
        right = lambda label: F.count_if(F.col(label).eqNullSafe(F.col("true_category")))
        reports.append(spark.read.parquet(f"{root}/scored/{month}").agg(
            F.lit(month).cast("date").alias("month"), F.lit(manifest["rows"]).cast("bigint").alias("train_rows"),
            F.count(F.lit(1)).alias("scored_rows"), right("predicted_category").alias("served_right"),
            right("prediction").alias("retrained_right")))
    return reduce(DataFrame.unionAll, reports)
