"""Training and applying the ticket classifier with MLlib.

The model is L2-regularized multinomial logistic regression on TF-IDF features,
minimizing ``C * sum(weight * log-loss) + ||W||^2 / 2`` with unpenalized
intercepts.  ``operators.logistic`` minimizes ``sum(weight * loss) / sum(weight) +
penalty * ||W||^2 / 2``, so ``penalty = 1 / (C * sum(weight))``.

Labels are indexed in ascending name order, so a tie in model score goes to
the smallest class name.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators import logistic
from labelwise.operators.features import fit_tfidf


@dataclass(frozen=True)
class Preset:
    name: str
    max_features: int
    C: float
    max_iter: int
    weights: str  # 'none', 'sample' or 'balanced'
    # Stop when the objective changes by less than this fraction between iterations.
    tol: float = 1e-6


# The three training presets: terms, inverse regularization C, iterations, row weights.
PRESETS = {
    "baseline": Preset("baseline", 1_000, 1.0, 1_000, "none"),
    "balanced": Preset("balanced", 1_000, 1.0, 1_000, "balanced"),
    "feedback": Preset("feedback", 50_000, 2.0, 200, "sample"),
}


def with_training_weights(rows: DataFrame, preset: Preset) -> DataFrame:
    """Rows with a ``_w`` weight column as the preset asks."""
    if preset.weights == "sample":
        return rows.withColumn("_w", F.coalesce(F.col("sample_weight").cast("double"), F.lit(1.0)))
    if preset.weights == "balanced":
        totals = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("category").alias("k")).first()
        per_class = rows.groupBy("category").agg(F.count(F.lit(1)).alias("_nc"))
        return rows.join(per_class, "category").withColumn(
            "_w", F.lit(float(totals["n"])) / (F.lit(float(totals["k"])) * F.col("_nc"))).drop("_nc")
    return rows.withColumn("_w", F.lit(1.0))


def train(rows: DataFrame, preset: Preset | str = "feedback") -> PipelineModel:
    """Fit features and classifier on training rows (text, category, optional sample_weight).

    The weighted features are persisted for the passes over them and released afterwards.
    """
    preset = PRESETS[preset] if isinstance(preset, str) else preset
    weighted = with_training_weights(rows.select("text", "category", *(
        ["sample_weight"] if "sample_weight" in rows.columns else [])), preset)
    features, _, _ = fit_tfidf(weighted, preset.max_features)
    indexer = StringIndexer(inputCol="category", outputCol="_label", stringOrderType="alphabetAsc",
                            handleInvalid="error").fit(weighted)
    total_weight = weighted.agg(F.sum("_w").alias("weight")).first()["weight"] or 1.0
    prepared = indexer.transform(features.transform(weighted)).select(
        "features", F.col("_label").alias("label"), F.col("_w").alias("weight"))
    classifier, iterations = logistic.fit(prepared, len(features.stages[1].vocabulary), len(indexer.labels),
                                          1.0 / (preset.C * total_weight), preset.max_iter, preset.tol)
    classifier.iterations = iterations
    classifier.setFeaturesCol("features").setPredictionCol("_pred_index")
    classifier.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    to_label = IndexToString(inputCol="_pred_index", outputCol="prediction", labels=indexer.labels)
    return PipelineModel(stages=[features, classifier, to_label])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a ``prediction`` label column added; a narrow transform, no shuffle."""
    scored = model.transform(rows)
    return scored.drop("features", "_raw", "_probability", "_pred_index")


def save_model(model: PipelineModel, path: str, manifest: dict) -> None:
    """Save the pipeline and a JSON manifest (preset, data version, classes, terms) beside it."""
    model.write().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string") \
        .coalesce(1).write.text(f"{path}/manifest")


def load_model(path: str) -> tuple[PipelineModel, dict]:
    spark = SparkSession.getActiveSession()
    manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
    return PipelineModel.load(f"{path}/model"), manifest


def describe(model: PipelineModel, preset: Preset, data_version: str | None, rows: int) -> dict:
    classifier = model.stages[1]
    labels = model.stages[2].getLabels()
    vocab = model.stages[0].stages[1].vocabulary
    return {"preset": asdict(preset), "data_version": data_version, "classes": len(labels),
            "terms": len(vocab), "rows": rows, "iterations": getattr(classifier, "iterations", None)}
