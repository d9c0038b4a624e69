"""Capture-line parsing cases.  The lines are made up for the tests."""

import base64
import json

from labelwise.operators import capture as cap


def lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                 "file_key string, line_no int, line string")


def b64(s):
    return base64.b64encode(s.encode("utf-8")).decode()


def envelope(req, resp, enc_in="BASE64", enc_out="BASE64", meta=None):
    return json.dumps({"captureData": {"endpointInput": {"data": req, "encoding": enc_in},
                                       "endpointOutput": {"data": resp, "encoding": enc_out}},
                       "eventMetadata": meta or {"inferenceTime": "2024-04-30T10:00:00Z"}})


def test_skipped_lines(spark):
    got = cap.parse_capture(lines(spark, ["", "   ", "not json", "[1]", "3", '{"a": 1', '{"a": 1} x'])).collect()
    assert got == []


def test_empty_object(spark):
    row = cap.parse_capture(lines(spark, ["{}"])).first()
    assert (row["event_time"], row["text"], row["text_len"], row["pred_label"]) == ("", "", 0, "unknown")


def test_repeated_keys_keep_the_last_value(spark):
    line = '{"eventTime": "a", "eventTime": "b", "endpointInput": {"data": "{\\"inputs\\": [1], \\"inputs\\": [2]}"}}'
    for parse in (cap.parse_capture, cap.parse_capture_legacy):
        row = parse(lines(spark, [line])).first()
        assert (row["event_time"], row["text"]) == ("b", "2")


def test_decode(spark):
    rows = cap.decode_capture(lines(spark, [
        envelope("aGk=", "aGk=", "base64", "JSON"), envelope("a$Gk=", b64("x"), "Base64"),
        envelope(7, "x", "JSON", "JSON")])).collect()
    assert [(r["request_payload"], r["response_payload"]) for r in rows] == [
        ("hi", "aGk="), ("", "x"), ("", "x")]


def test_request_text_and_prediction(spark):
    texts = [
        envelope(b64(json.dumps({"inputs": ["x", "y"]})), b64(json.dumps({"predictions": ["lbl"]}))),
        envelope(b64("  plain text \n"), b64("  label \t")),
        envelope(b64(json.dumps({"inputs": []})), b64(json.dumps({"predictions": []}))),
        envelope(b64(json.dumps({"other": 1})), b64(json.dumps({"category": "c"}))),
        envelope(b64(""), b64("   ")),
    ]
    got = [(r["text"], r["pred_label"]) for r in cap.parse_capture(lines(spark, texts)).collect()]
    assert got[0] == ("x", "lbl")
    assert got[1] == ("plain text", "label")
    assert got[2] == ('{"inputs": []}', '{"predictions": []}')
    assert got[3] == ('{"other": 1}', '{"category": "c"}')
    assert got[4] == ("", "unknown")


def test_event_time_order(spark):
    texts = [envelope("", "", meta={"inferenceTime": "", "eventTime": "2024-01-02T00:00:00Z"}),
             json.dumps({"eventTime": "2024-01-03T00:00:00Z", "eventMetadata": {}}),
             envelope("", "", meta={"inferenceTime": "2024-01-01T00:00:00Z", "eventTime": "x"})]
    got = [r["event_time"] for r in cap.parse_capture(lines(spark, texts)).collect()]
    assert got == ["2024-01-02T00:00:00Z", "2024-01-03T00:00:00Z", "2024-01-01T00:00:00Z"]


def test_nested_node_wins_over_top_level(spark):
    line = json.dumps({"captureData": {"endpointInput": {"data": b64("nested"), "encoding": "BASE64"},
                                       "endpointOutput": {}},
                       "endpointInput": {"data": "top"}, "endpointOutput": {"data": "top-label"}})
    row = cap.parse_capture(lines(spark, [line])).first()
    assert (row["text"], row["pred_label"]) == ("nested", "top-label")


def test_legacy_reader(spark):
    texts = [json.dumps({"eventTime": "t", "endpointInput": {"data": "  raw  "},
                         "endpointOutput": {"data": json.dumps({"predictions": []})}}),
             json.dumps({"endpointInput": {"data": json.dumps({"inputs": ["q"]})},
                         "endpointOutput": {"data": "  lab  "}}),
             envelope(b64("ignored"), b64("ignored"))]
    got = [(r["event_time"], r["text"], r["pred_label"])
           for r in cap.parse_capture_legacy(lines(spark, texts)).collect()]
    assert got == [("t", "  raw  ", "unknown"), ("", "q", "lab"), ("", "", "unknown")]


def test_response_labels(spark):
    payloads = [json.dumps({"predictions": ["p"]}), json.dumps({"category": "c"}),
                json.dumps({"prediction": "q"}), "plain", json.dumps({"category": 3})]
    df = spark.createDataFrame([(p,) for p in payloads], "response_payload string")
    got = [r[0] for r in df.select(cap.response_label(df["response_payload"])).collect()]
    assert got == ["p", "c", "q", None, None]


def test_quality_summary(spark):
    df = spark.createDataFrame([(0, "unknown"), (4, "a"), (5, "a"), (11, "b")],
                               "text_len int, pred_label string")
    row = df.agg(*cap.quality_summary(df)).first()
    assert (row["n"], row["empty_ratio"], row["short_ratio"], row["mean_len"], row["unknown_ratio"]) == (
        4, 0.25, 0.5, 5.0, 0.25)
    shares = {r["pred_label"]: r["share"] for r in cap.label_shares(df).collect()}
    assert abs(sum(shares.values()) - 1.0) < 1e-12


def test_emoji_counts_as_one_code_point(spark):
    row = cap.parse_capture(lines(spark, [envelope(b64("hi \U0001F621\n"), b64("x"))])).first()
    assert row["text_len"] == 4


def test_strip_handles_multibyte_blanks(spark):
    from labelwise.functions.text import strip_unicode
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("　x ",), ("  \U0001F621  ",), (" ",), (None,)], "t string")
    got = [r[0] for r in df.select(strip_unicode(F.col("t"))).collect()]
    assert got == ["x", "\U0001F621", "", None]


def test_parse_of_written_out_lines(spark):
    """Made-up capture lines with the values they must give; "aGkg" is base64 for "hi "."""
    cases = [
        ('{"captureData": {"endpointInput": {"data": "aGkg", "encoding": "base64"}, '
         '"endpointOutput": {"data": "{\\"predictions\\": [\\"card\\"]}", "encoding": "JSON"}}, '
         '"eventMetadata": {"inferenceTime": "2024-01-02T03:04:05Z"}}', ("2024-01-02T03:04:05Z", "hi", 2, "card")),
        ('{"captureData": {"endpointInput": {"data": "{\\"inputs\\": [\\" a b \\"]}", "encoding": "JSON"}}, '
         '"eventMetadata": {"inferenceTime": "", "eventTime": "t"}}', ("t", " a b ", 5, "unknown")),
        ('{"eventTime": "e", "endpointInput": {"data": "plain "}, "endpointOutput": {"data": " fee "}}',
         ("e", "plain", 5, "fee")),
        ('{"captureData": {"endpointInput": {"data": "%%", "encoding": "BASE64"}}}', ("", "", 0, "unknown")),
        ("{}", ("", "", 0, "unknown")), ("not json", None), ("[1]", None), ("  ", None), (None, None)]
    lines = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(cases)],
                                  "file_key string, line_no int, line string")
    got = {r["line_no"]: (r["event_time"], r["text"], r["text_len"], r["pred_label"])
           for r in cap.parse_capture(lines).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases) if want}


def test_legacy_reader_takes_null_data_as_absent(spark):
    lines = spark.createDataFrame([("f", 1, '{"endpointInput": {"data": null}, "endpointOutput": {"data": null}}')],
                                  "file_key string, line_no int, line string")
    row = cap.parse_capture_legacy(lines).first()
    assert (row["text"], row["pred_label"]) == ("", "unknown")

