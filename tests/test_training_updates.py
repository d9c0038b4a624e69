"""Daily updates of a stored training set, and its changes.  All rows are made up."""

from datetime import datetime

from labelwise.plans.training_data import TRAINING_SET_COLUMNS, training_set, training_set_changes
from labelwise.plans.training_updates import UpdatedTrainingSet
from labelwise.tables import CORRECTION_SCHEMA, LOG_SCHEMA

LOG = "request_id string, input_text string, predicted_category string, file_key string, line_no int"
CORRECTIONS = "request_id string, true_category string, batch_key string, line_no int, received_at timestamp"


def test_repeated_and_empty_days_change_nothing(spark, tmp_root):
    lines = lambda ids: spark.createDataFrame([(f"r{i}", f"text {i}", "a", "f", i) for i in ids], LOG)
    corrections = lambda ids: spark.createDataFrame([(f"r{i}", "b", "batch", i, None) for i in ids], CORRECTIONS)
    golden = spark.createDataFrame([("test", "g:1", None, "a", "golden", 1.0, False)],
                                   "split string, row_id string, text string, category string, source string, sample_weight double, is_misclassified boolean")
    stored = UpdatedTrainingSet(spark, tmp_root)
    stored.start(golden)
    assert stored.read().select(TRAINING_SET_COLUMNS).collect() == golden.collect()

    first = ("2024-01-01", lines(range(8)), corrections(range(5)), lines([]), corrections([]))
    assert stored.update(*first) and not stored.update(*first)
    assert stored.read().count() == 6
    # An old line gets its correction, and a new line meets an old one.
    second = ("2024-01-02", lines([4]), corrections([6, 7]), lines(range(8)), corrections(range(5)))
    assert stored.update(*second) and stored.read().count() == 9
    assert not stored.update("2024-01-03", lines([20]), corrections([30]), lines(range(8)), corrections(range(8)))
    assert stored.read().count() == 9 and stored.read("2024-01-01").count() == 6


def test_comparing_training_sets_carries_no_texts(spark, tmp_root):
    golden = [(1, "train", "text", "a"), (2, "test", None, "b")]
    spark.createDataFrame(golden, "example_id long, split string, text string, category string").write.parquet(f"{tmp_root}/golden_examples.parquet")
    # Every seventh text is blank, so its line is left out.
    log = [(f"r{i}", None, "m", "1", "text" if i % 7 else " ", "a", "2024-01-01", "f", i) for i in range(40)]
    spark.createDataFrame(log, LOG_SCHEMA).write.parquet(f"{tmp_root}/inference_log.parquet")
    corrections = [("batch", i, datetime(2024, 1 + i % 12, 1), f"r{i}", "text", "ab"[i % 2], None, "1") for i in range(40)]
    spark.createDataFrame(corrections, CORRECTION_SCHEMA).write.parquet(f"{tmp_root}/correction_batches.parquet")
    whole, without = training_set(spark, tmp_root), training_set(spark, tmp_root, with_text=False)
    assert sorted(whole.drop("text").collect()) == sorted(without.collect()) and whole.count() == 36
    changes = training_set_changes(spark, tmp_root)
    stored = [line for line in changes._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LogicalRDD" in line]
    assert changes.count() > 0 and any("row_id#" in line for line in stored) and not any("text#" in line for line in stored)
