"""Erasure of listed customers' tickets.  All addresses and tickets are made up for the tests."""

import base64
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelwise.operators.capture import parse_capture
from labelwise.plans import erasure
from labelwise.tables import read_table

STORES = ("inference_log", "correction_batches", "capture_lines")
LISTED = re.compile(r"(?<![^\W_])user[0-9]*[02468]@mail\.example\.invalid(?![^\W_])", re.I)


def rows_of(spark, root, name):
    return Counter(map(tuple, read_table(spark, root, name).collect()))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_erasure_equals_a_plain_version(spark, data_root, tmp_root, sample):
    tables = f"{data_root}/{sample}"
    before = {name: read_table(spark, tables, name).collect() for name in STORES}
    lines = read_table(spark, tables, "capture_lines").select("line", "line_no", F.col("line").alias("file_key"))
    tickets = {r.file_key: r.text for r in parse_capture(lines).collect()}
    named = {"inference_log": lambda r: r.input_text, "correction_batches": lambda r: r.text,
             "capture_lines": lambda r: f"{r.line} \n {tickets.get(r.line)}"}
    hit = lambda name, row: bool(LISTED.search(named[name](row) or ""))
    ids = {r.request_id for name in STORES[:2] for r in before[name] if hit(name, r)} - {None}
    gone = {name: [r for r in before[name] if hit(name, r) or (name != "capture_lines" and r.request_id in ids)]
            for name in STORES}
    want = Counter((name, r.batch_key if name == "correction_batches" else r.file_key, r.line_no)
                   for name in STORES for r in gone[name])

    receipt = erasure.erase_tickets(spark, tables, f"{tmp_root}/new").collect()
    assert {(r.store, r.file_key, r.line_no): r.copies for r in receipt} == want and len(receipt) == len(want)
    for name in STORES:
        assert rows_of(spark, f"{tmp_root}/new", name) == Counter(map(tuple, before[name])) - Counter(map(tuple, gone[name]))
    assert erasure.erase_tickets(spark, f"{tmp_root}/new", f"{tmp_root}/again").count() == 0


def test_neighbouring_letters_and_digits_make_another_address(spark):
    address = "user12@mail.example.invalid"
    texts = {address: True, f"<{address.upper()}>.": True, f"_{address}_": True, f"x{address}": False, f"é{address}": False,
             f"{address}2": False, "user13@mail.example.invalid": False, "user@mail.example.invalid": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", erasure.names_customer(F.col("text"), erasure.LISTED_ADDRESSES).alias("named")).collect()
    assert {r.text: r.named for r in found} == texts


def test_encoded_captures_and_rows_without_request_id(spark, tmp_root):
    data = base64.b64encode(json.dumps({"inputs": ["from user2@mail.example.invalid"]}).encode()).decode()
    line = json.dumps({"captureData": {"endpointInput": {"data": data, "encoding": "BASE64"}}})
    spark.createDataFrame([("c", 1, line), ("c", 1, "not json"), ("c", 2, None)], "file_key string, line_no int, line string") \
        .write.parquet(f"{tmp_root}/capture_lines.parquet")
    spark.createDataFrame([(None, "user2@mail.example.invalid", "f", 1), (None, "other", "f", 2), ("r", "other", "f", 3)],
                          "request_id string, input_text string, file_key string, line_no int") \
        .write.parquet(f"{tmp_root}/inference_log.parquet")
    spark.createDataFrame([("r", "ask user4@mail.example.invalid", "b", 1)],
                          "request_id string, text string, batch_key string, line_no int") \
        .write.parquet(f"{tmp_root}/correction_batches.parquet")
    receipt = erasure.erase_tickets(spark, tmp_root, f"{tmp_root}/new").collect()
    assert sorted(map(tuple, receipt)) == [("capture_lines", "c", 1, 1), ("correction_batches", "b", 1, 1),
                                           ("inference_log", "f", 1, 1), ("inference_log", "f", 3, 1)]
    assert rows_of(spark, f"{tmp_root}/new", "capture_lines") == {("c", 1, "not json"): 1, ("c", 2, None): 1}
