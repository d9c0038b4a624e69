"""A log that is compacted while it grows.  All log lines are made up."""

import pathlib
import shutil

from labelwise.sources import live_log
from labelwise.sources.logs import append_prediction_log
from labelwise.tables import LOG_SCHEMA


def lines(spark, keys, day="2024-01-01"):
    return spark.createDataFrame([(f"r{k}", None, "m", "1", f"text\n{k}", None, day, k, 1) for k in keys], LOG_SCHEMA)


def keys_in(log):
    return sorted(r["file_key"] for r in log.collect())


def test_every_reader_sees_each_line_once(spark, tmp_root):
    assert live_log.read_live_log(spark, tmp_root).count() == 0
    assert not live_log.compact_live_log(spark, tmp_root)
    for keys in ("abcd", "bcde", "e"):
        append_prediction_log(lines(spark, keys), f"{tmp_root}/incoming")
    early = live_log.read_live_log(spark, tmp_root)
    assert live_log.compact_live_log(spark, tmp_root)
    late = live_log.read_live_log(spark, tmp_root)
    assert keys_in(early) == keys_in(late) == list("abcde") and len(late.inputFiles()) == 1

    append_prediction_log(lines(spark, "ef").union(lines(spark, "g", "2024-01-02")), f"{tmp_root}/incoming")
    assert keys_in(live_log.read_live_log(spark, tmp_root)) == list("abcdefg")
    assert live_log.compact_live_log(spark, tmp_root)
    for row in live_log.replaced_files(spark, tmp_root).collect():
        pathlib.Path(row["path"].removeprefix("file:")).unlink()
    found = live_log.read_live_log(spark, tmp_root)
    assert keys_in(found) == list("abcdefg") and len(found.inputFiles()) == 2
    assert sorted(map(str, found.where("file_key = 'a'").collect())) == sorted(map(str, lines(spark, "a").collect()))
    assert not live_log.compact_live_log(spark, tmp_root)


def test_an_unfinished_compaction_does_not_count(spark, tmp_root):
    for key in "abc":
        append_prediction_log(lines(spark, key), f"{tmp_root}/incoming")
    assert live_log.compact_live_log(spark, tmp_root)
    for kind in ("merged", "replaced"):
        done = next(pathlib.Path(tmp_root, kind).iterdir())
        shutil.copytree(done, done.with_name("crashed"))
    append_prediction_log(lines(spark, "d"), f"{tmp_root}/incoming")
    assert keys_in(live_log.read_live_log(spark, tmp_root)) == list("abcd")


def test_merged_files_are_compressed_and_stay_as_they_are(spark, tmp_root):
    for part in range(3):
        append_prediction_log(lines(spark, range(part * 1000, part * 1000 + 1000)).coalesce(1), f"{tmp_root}/incoming")
    size = lambda folder: sum(f.stat().st_size for f in pathlib.Path(tmp_root, folder).rglob("part-*"))
    most = size("incoming") // 2 + 1
    assert live_log.compact_live_log(spark, tmp_root, file_bytes=most)
    assert 3 * size("merged") < size("incoming") and live_log.read_live_log(spark, tmp_root).count() == 3000
    assert not live_log.compact_live_log(spark, tmp_root, file_bytes=most)
