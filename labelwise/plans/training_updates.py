"""A training set that is kept current day by day instead of being rebuilt.

Layout under a root::

    golden/*.parquet               curated rows, written once
    feedback/<attempt>/*.parquet   the feedback rows that one update added, with their split keys
    counts/<attempt>/*.parquet     rows per class and bucket of the split key, up to that update
    cuts/, decisions/<attempt>     where the split lies after that update
    _commits/*.json                one commit per update: day, attempt and kind of split

A row's side of the split follows from its own key and the cuts, so rows that change sides
are not rewritten.  An update joins the day's lines and corrections with what matches them in
the history, adds their counts, and ranks the rows of the few buckets on the boundary.  The
history is read for matching request ids only; none of it is shuffled or written again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise import params
from labelwise.functions.time import instant_literal
from labelwise.operators import feedback as fb
from labelwise.operators import splits
from labelwise.operators.joins import bounded_broadcast
from labelwise.plans.training_data import TRAINING_SET_COLUMNS, corrections_normalize, curated_rows
from labelwise.session import checkpoint_root, fresh_dir, use_utc
from labelwise.sources.commits import CommitLog
from labelwise.tables import LOG_SCHEMA, read_log_table

FIRST_DAY, LAST_DAY = "2024-04-24", "2024-04-30"


def _matching(history: DataFrame, day: DataFrame) -> DataFrame:
    """Rows of the history whose request id occurs in the day's rows."""
    ids = bounded_broadcast(day.select("request_id").distinct())
    return history.join(ids, "request_id", "left_semi").checkpoint()


class UpdatedTrainingSet:
    """Stored versions of the training set, one after each update."""

    def __init__(self, spark: SparkSession, root: str, seed: int = params.SEED, test_fraction: float = params.TEST_FRACTION):
        self.spark, self.root = spark, root.rstrip("/")
        self.seed, self.test_fraction = seed, test_fraction
        self.log = CommitLog(spark, self.root)

    def _read(self, kind: str, *attempts: str) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.root}/{kind}/{a}" for a in attempts))

    def start(self, golden: DataFrame) -> None:
        """Store the curated rows, with their own split, as the part that updates leave alone."""
        attempt = uuid.uuid4().hex
        golden.select(*TRAINING_SET_COLUMNS).write.parquet(f"{self.root}/golden/{attempt}")
        self.log.append(lambda: None if self.log.last() else {"golden": attempt})

    def update(self, day: str, lines: DataFrame, corrections: DataFrame, earlier_lines: DataFrame,
               earlier_corrections: DataFrame) -> bool:
        """Add the log lines and normalized corrections that arrived on ``day``.

        Returns whether there is a new version.  A day that was already added changes nothing,
        and neither does one that brings no feedback.
        """
        checkpoint_root(self.spark)
        if self.log.newest(day=day):
            return False
        seen, attempt = self.log.last(), uuid.uuid4().hex
        to_day = _matching(earlier_corrections, lines).unionByName(corrections)
        pairs = fb.feedback_join(lines, to_day).unionByName(
            fb.feedback_join(_matching(earlier_lines, corrections), corrections))
        rows = fb.feedback_clean(fb.feedback_weights(pairs)).select(fb.feedback_row_id().alias("row_id"), *fb.TRAINING_COLUMNS)
        keyed = splits.keyed_rows(rows, "row_id", "category", self.seed)
        keyed.sortWithinPartitions("_bk").write.parquet(f"{self.root}/feedback/{attempt}")
        added = self._read("feedback", attempt)
        if added.isEmpty():
            return False
        held = [e for e in self.log.newest_first() if "day" in e]
        counts = splits.bucket_counts(added)
        if held:
            counts = (counts.unionByName(self._read("counts", held[0]["attempt"])).groupBy("_cls", "_bk")
                      .agg(F.sum("_m").alias("_m")))
        counts.write.parquet(f"{self.root}/counts/{attempt}")
        plan = splits.plan_split(self._read("feedback", attempt, *(e["attempt"] for e in held)), self._read("counts", attempt),
                                 "row_id", "adaptive", self.test_fraction, "category")
        plan.cuts.write.parquet(f"{self.root}/cuts/{attempt}")
        plan.decisions.write.parquet(f"{self.root}/decisions/{attempt}")
        commit = {"day": day, "attempt": attempt, "strategy": plan.strategy}
        if self.log.append(lambda: commit if self.log.last() == seen else None) is None:
            return self.update(day, lines, corrections, earlier_lines, earlier_corrections)
        return True

    def read(self, day: str | None = None) -> DataFrame:
        """The training set after the update of ``day``, or after the last one."""
        entries = list(self.log.newest_first())
        golden = self._read("golden", entries[-1]["golden"])
        updates = [e for e in entries if "day" in e and (day is None or e["day"] <= day)]
        if not updates:
            return golden
        newest = updates[0]["attempt"]
        plan = splits.SplitPlan(updates[0]["strategy"], self._read("cuts", newest), self._read("decisions", newest))
        feedback = splits.apply_split(self._read("feedback", *(e["attempt"] for e in updates)), plan, "row_id")
        return golden.unionByName(feedback.select(*TRAINING_SET_COLUMNS))


def training_set_updates(spark: SparkSession, tables: str, out_dir: str | None = None,
                         first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Start from everything before ``first_day``, then add day after day; returns the last version.

    A day brings the log lines of its folder and the corrections received on it.  The last day
    also takes everything later.
    """
    use_utc(spark)
    stored = UpdatedTrainingSet(spark, out_dir or fresh_dir(spark, "training-updates"))
    stored.start(curated_rows(spark, tables))
    log = read_log_table(spark, tables, "inference_log", LOG_SCHEMA)
    corrections = corrections_normalize(spark, tables)
    nothing = log.limit(0), corrections.limit(0)
    received = F.col("received_at")
    start = dt.date.fromisoformat(first_day)
    before = start - dt.timedelta(days=1)
    stored.update(before.isoformat(), log.where(F.col("log_date") < first_day),
                  corrections.where(received < instant_literal(f"{first_day}T00:00:00Z")), *nothing)
    for i in range((dt.date.fromisoformat(last_day) - start).days + 1):
        day, following = ((start + dt.timedelta(days=i + k)).isoformat() for k in (0, 1))
        since, until = (instant_literal(f"{d}T00:00:00Z") for d in (day, following))
        new_lines, new_corrections = F.col("log_date") >= day, received >= since
        if day != last_day:
            new_lines, new_corrections = new_lines & (F.col("log_date") < following), new_corrections & (received < until)
        stored.update(day, log.where(new_lines), corrections.where(new_corrections),
                      log.where(F.col("log_date") < day), corrections.where(received < since))
    return stored.read()
