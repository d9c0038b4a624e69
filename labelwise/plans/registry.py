"""Model-registry jobs: which version serves, stage updates, and run lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise import params
from labelwise.plans.evaluation import champion_challenger
from labelwise.session import fresh_dir
from labelwise.sources.reports import append_report, read_report
from labelwise.tables import read_table

REGISTRY_SCHEMA = "version_id bigint, model_name string, version int, stage string, aliases array<string>"

# Rules for the serving version, in order: alias 'champion', the misspelt alias
# 'chempion', stage 'Production', stage 'Prod', then a truthy champion tag.
SERVING_RULES = [
    ("alias", "array_contains(coalesce(aliases, array()), 'champion')"),
    ("alias", "array_contains(coalesce(aliases, array()), 'chempion')"),
    ("stage", "stage = 'Production'"),
    ("stage", "stage = 'Prod'"),
    ("tag", "lower(trim(champion_tag)) IN ('true', '1', 'yes')"),
]


def serving_versions(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per model name, the version the first matching rule selects (greatest version within it),
    and the model names no rule matches."""
    priority = F.lit(None).cast("int")
    rule = F.lit(None).cast("string")
    for i, (name, condition) in reversed(list(enumerate(SERVING_RULES))):
        priority = F.when(F.expr(condition), F.lit(i)).otherwise(priority)
        rule = F.when(F.expr(condition), F.lit(name)).otherwise(rule)
    ranked = versions.select("model_name", "version", "version_id",
                             priority.alias("_p"), rule.alias("rule"))
    best = (ranked.where(F.col("_p").isNotNull())
            .groupBy("model_name")
            .agg(F.min_by(F.struct("version", "version_id", "rule"),
                          F.struct(F.col("_p"), -F.col("version"))).alias("b"))
            .select("model_name", "b.version", "b.version_id", "b.rule"))
    missing = (versions.select("model_name").distinct()
               .join(best.select("model_name"), "model_name", "left_anti")
               .withColumn("error", F.lit("no servable version")))
    return best, missing


def model_to_load(spark: SparkSession, tables: str) -> DataFrame:
    """The version of each model that serves traffic, and the rule that chose it."""
    return serving_versions(read_table(spark, tables, "model_versions"))[0]


def model_to_load_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Model names with no servable version."""
    return serving_versions(read_table(spark, tables, "model_versions"))[1]


def apply_stage_decision(versions: DataFrame, decision: DataFrame,
                         model_name: str = params.MODEL_NAME) -> DataFrame:
    """Registry rows with the decided stages merged in; aliases follow a promotion.

    ``decision`` has one row per role (two rows), so it is broadcast.  Rerunning
    the update gives the same table.
    """
    rows = decision.select("model_version", "role", "new_stage").collect()
    promoted = any(r["role"] == "challenger" and r["new_stage"] == "Production" for r in rows)
    roles = F.broadcast(versions.sparkSession.createDataFrame(
        [(int(r["model_version"]), r["role"], r["new_stage"]) for r in rows],
        "version int, role string, new_stage string"))
    matched = versions.join(
        roles, (versions["model_name"] == F.lit(model_name)) & (versions["version"] == roles["version"]),
        "left")
    aliases = versions["aliases"]
    if promoted:
        held = F.coalesce(aliases, F.array().cast("array<string>"))
        aliases = (F.when(F.col("role") == "challenger", F.array_union(held, F.array(F.lit("champion"))))
                   .when(F.col("role") == "champion", F.array_remove(aliases, "champion"))
                   .otherwise(aliases))
    return matched.select(
        versions["version_id"], versions["model_name"], versions["version"],
        F.coalesce(F.col("new_stage"), versions["stage"]).alias("stage"),
        aliases.alias("aliases"))


def registry_stage_update(spark: SparkSession, tables: str, registry_root: str | None = None) -> DataFrame:
    """Merge the champion-challenger decision on the scored rows into the registry.

    The result is stored as the registry's newest version, and returned as stored.
    """
    root = registry_root or fresh_dir(spark, "registry")
    updated = apply_stage_decision(read_table(spark, tables, "model_versions"), champion_challenger(spark, tables))
    append_report(updated, root, {"registry": "models"})
    return read_report(spark, root, {"registry": "models"}, REGISTRY_SCHEMA).drop("registry")


def find_evaluation_runs(versions: DataFrame, requests: DataFrame, newest: int = 200) -> DataFrame:
    """For each requested data version: the newest run trained on it, else, among the
    ``newest`` runs, the newest whose name contains the request's timestamp key."""
    by_version = (requests.join(versions, requests["requested"] == versions["data_version"])
                  .groupBy("requested")
                  .agg(F.max_by(F.struct("run_name", "version_id"), F.col("created_at")).alias("m"))
                  .select("requested", F.col("m.run_name").alias("r1"), F.col("m.version_id").alias("v1")))
    recent = versions.orderBy(F.col("created_at").desc()).limit(newest).select(
        "run_name", "version_id", "created_at")
    key = F.substring(requests["requested"], 2, 1 << 30)
    by_name = (requests.join(F.broadcast(recent), F.col("run_name").contains(key))
               .groupBy("requested")
               .agg(F.max_by(F.struct("run_name", "version_id"), F.col("created_at")).alias("m"))
               .select("requested", F.col("m.run_name").alias("r2"), F.col("m.version_id").alias("v2")))
    out = requests.join(by_version, "requested", "left").join(by_name, "requested", "left")
    return out.select(
        "requested", F.when(F.col("v1").isNotNull(), F.col("r1")).otherwise(F.col("r2")).alias("run_name"),
        F.coalesce("v1", "v2").alias("version_id"),
        F.when(F.col("v1").isNotNull(), F.lit("data_version"))
        .when(F.col("v2").isNotNull(), F.lit("name")).alias("rule"))


def evaluation_run_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Run lookup for every data version in the registry, plus look-alike versions that match none."""
    versions = read_table(spark, tables, "model_versions")
    known = versions.select(F.col("data_version").alias("requested")).where(F.col("requested").isNotNull())
    requests = known.unionByName(known.select(F.replace("requested", F.lit("v"), F.lit("x")).alias(
        "requested"))).distinct()
    return find_evaluation_runs(versions, requests)
