"""A stored model registry: versions, their stages, and the saved model of each.

Every change is one commit that holds the changed rows.  A registration reads the
registry, decides the stages and commits; if another job came first, it decides again.
So no registration is lost, and each model name has at most one champion.
"""

from __future__ import annotations

import math
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators.model import load_model, save_model
from labelwise.sources.commits import CommitLog

VERSION_SCHEMA = ("version_id bigint, model_name string, version int, stage string, aliases array<string>, "
                  "champion_tag string, data_version string, run_name string, created_at timestamp, "
                  "macro_f1 double, weighted_f1 double, model_path string")
COLUMNS = [field.split()[0] for field in VERSION_SCHEMA.split(", ")]
SERVING, DISPLACED, CHALLENGER = "Production", "Archived", "Staging"
CHAMPION_ALIAS = "champion"


class ModelNotSaved(LookupError):
    """The registry names no saved model for a version."""


def _strength(row: dict) -> tuple:
    """Order of champions: macro F1 (missing is worst), then version, then version id."""
    score = row["macro_f1"]
    return (-math.inf if score is None or math.isnan(score) else score, row["version"], row["version_id"])


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, self.root)

    def rows(self) -> dict[int, dict]:
        """Current rows by version id; ``commit`` is the number that registered each."""
        found: dict[int, dict] = {}
        for number in range(1, self.log.last() + 1):
            for row in self.log.entry(number)["rows"]:
                first = found.get(row["version_id"], {"commit": number})["commit"]
                found[row["version_id"]] = {**row, "commit": first}
        return found

    def versions(self) -> DataFrame:
        """The registry as a table, with the commit that registered each version."""
        rows = [tuple(row[c] for c in (*COLUMNS, "commit")) for row in self.rows().values()]
        stored = self.spark.createDataFrame(rows, VERSION_SCHEMA.replace("timestamp", "string") + ", commit bigint")
        return stored.withColumn("created_at", F.col("created_at").cast("timestamp"))

    def start_from(self, versions: DataFrame) -> None:
        """Take over an existing registry table, unless this registry has commits; columns it lacks are null."""
        kept = [F.col(c) if c in versions.columns else F.lit(None).alias(c) for c in COLUMNS]
        table = versions.select(kept).withColumn("created_at", F.col("created_at").cast("string"))
        rows = [row.asDict() for row in table.collect()]
        self.log.append(lambda: None if self.log.last() or not rows else {"rows": rows})

    def save(self, model: PipelineModel, manifest: dict) -> str:
        """Save a fitted model in a folder of its own; it belongs to the version registered with this path."""
        path = f"{self.root}/models/{uuid.uuid4().hex}"
        save_model(model, path, manifest)
        return path

    def attach(self, version_id: int, model_path: str) -> None:
        """Name the saved model of a registered version."""
        self.log.append(lambda: {"rows": [{**self.rows()[version_id], "model_path": model_path}]})

    def load(self, model_name: str, version: int) -> tuple[PipelineModel, dict]:
        """The saved model of a version, with its manifest; fails if there is none."""
        for row in self.rows().values():
            if (row["model_name"], row["version"]) == (model_name, version) and row["model_path"]:
                return load_model(row["model_path"])
        raise ModelNotSaved(f"no saved model for version {version} of {model_name!r} in {self.root}")

    def register(self, model_name: str, **values: object) -> dict:
        """Add a version, let it challenge the serving one, and return its row.

        ``version`` and ``version_id`` are the next free ones unless given.  The challenger
        serves if there is no champion, the champion has no score, or its own macro F1 is
        greater; a tie goes to the greater version.  A promotion archives all other serving
        versions of the name and takes their champion alias.
        """
        held: dict = {}

        def decide() -> dict:
            rows = self.rows()
            own = [r for r in rows.values() if r["model_name"] == model_name]
            new = {c: None for c in COLUMNS} | {
                "model_name": model_name, "aliases": [],
                "version": max((r["version"] for r in own), default=0) + 1,
                "version_id": max(rows, default=0) + 1} | values
            serving = [r for r in own if r["stage"] == SERVING]
            champion = max(serving, key=lambda r: (r["version"], r["version_id"]), default=None)
            if champion and _strength(new) <= _strength(champion):
                new["stage"], changed = CHALLENGER, []
            else:
                new["stage"] = SERVING
                new["aliases"] = [*new["aliases"], CHAMPION_ALIAS]
                changed = [{**r, "stage": DISPLACED if r["stage"] == SERVING else r["stage"],
                            "aliases": r["aliases"] and [a for a in r["aliases"] if a != CHAMPION_ALIAS]}
                           for r in own if r["stage"] == SERVING or CHAMPION_ALIAS in (r["aliases"] or ())]
            held.update(new)
            return {"rows": [new, *changed]}

        commit = self.log.append(decide)
        return {**held, "commit": commit}
