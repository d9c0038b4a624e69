"""Parsing of raw endpoint capture lines, as column expressions in the scan stage.

A capture line is a JSON object.  The current writer nests the request and
response under ``captureData`` with an ``encoding`` per side (base64 or plain);
an older writer puts ``endpointInput``/``endpointOutput`` and ``eventTime`` at
the top level.  Blank, malformed and non-object lines are skipped.

Parsing is a chain of projections in which every intermediate value (the
stripped line, the parsed VARIANT, each node, each decoded payload) is its own
column, computed once and referenced by name; Catalyst keeps projections
apart rather than duplicating such expensive expressions.  No shuffle, no
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.functions import payload as P
from labelwise.functions.text import code_points, strip_unicode
from labelwise.params import UNKNOWN_LABEL

PARSED_COLUMNS = ["file_key", "line_no", "event_time", "text", "text_len", "pred_label"]


def _parse_text(df: DataFrame, source: str, prefix: str) -> DataFrame:
    """Adds ``<prefix>_s`` (the stripped text) and ``<prefix>_v`` (its JSON object, else null).

    Of a key that an object repeats, the last value counts.  Spark takes that from the
    session's settings; by default it would reject the object.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stripped = f"{prefix}_s"
    df = df.withColumn(stripped, strip_unicode(F.col(source)))
    s = F.col(stripped)
    return df.withColumn(f"{prefix}_v", F.when(s.startswith("{") & s.endswith("}"), F.try_parse_json(s)))


def _objects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are JSON objects, with the parsed value in ``_v``.

    Other lines are dropped by a generator (one row for an object, none
    otherwise) rather than a filter: Catalyst would push a filter on the parsed
    value down into the scan, parsing every line twice and on the scan's tasks
    instead of the spread ones.
    """
    parsed = _parse_text(lines, line_col, "_line")
    keep = F.explode(F.when(F.col("_line_v").isNotNull(), F.array(F.lit(True))))
    return (parsed.withColumn("_keep", keep).withColumnRenamed("_line_v", "_v")
            .drop("_line_s", "_keep"))


def _with_nodes(objects: DataFrame) -> DataFrame:
    """Adds ``_in`` and ``_out``: the nested node when a non-empty object, else the
    top-level node when an object, else null."""
    v = F.col("_v")
    df = objects.withColumns({
        "_in_nested": P.field(v, "$.captureData.endpointInput"),
        "_in_top": P.field(v, "$.endpointInput"),
        "_out_nested": P.field(v, "$.captureData.endpointOutput"),
        "_out_top": P.field(v, "$.endpointOutput"),
    })

    def pick(nested: str, top: str) -> Column:
        return (F.when(P.is_nonempty_object(F.col(nested)), F.col(nested))
                .when(P.is_object(F.col(top)), F.col(top)))

    return df.withColumns({"_in": pick("_in_nested", "_in_top"),
                           "_out": pick("_out_nested", "_out_top")})


def _with_payloads(df: DataFrame) -> DataFrame:
    """Adds ``_req`` and ``_resp``: each node's data decoded (never null)."""
    df = df.withColumns({
        "_in_data": P.string_field(F.col("_in"), "$.data"),
        "_in_enc": P.string_field(F.col("_in"), "$.encoding"),
        "_out_data": P.string_field(F.col("_out"), "$.data"),
        "_out_enc": P.string_field(F.col("_out"), "$.encoding"),
    })
    return df.withColumns({"_req": P.decode_payload(F.col("_in_data"), F.col("_in_enc")),
                           "_resp": P.decode_payload(F.col("_out_data"), F.col("_out_enc"))})


def event_time(v: Column) -> Column:
    """First non-empty string of inferenceTime, metadata eventTime, top-level eventTime; else ''."""
    candidates = [P.string_field(v, "$.eventMetadata.inferenceTime"),
                  P.string_field(v, "$.eventMetadata.eventTime"),
                  P.string_field(v, "$.eventTime")]
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in candidates], F.lit(""))


def with_request_text(df: DataFrame, payload: str, out: str = "text") -> DataFrame:
    """Adds the ticket text of a request payload column.

    The first ``inputs`` element of a JSON object (strings as is, other values as
    JSON text); otherwise the payload stripped of Unicode whitespace.
    """
    df = _parse_text(df, payload, "_rq")
    df = df.withColumn("_rq_first", P.first_element(F.col("_rq_v"), "$.inputs"))
    return df.withColumn(out, F.coalesce(P.as_text(F.col("_rq_first")), F.col("_rq_s"))).drop(
        "_rq_s", "_rq_v", "_rq_first")


def with_predicted_label(df: DataFrame, payload: str, out: str = "pred_label",
                         unknown: str = UNKNOWN_LABEL) -> DataFrame:
    """Adds the predicted label of a response payload column.

    The first ``predictions`` element of a JSON object; else the stripped payload,
    even when it is JSON; else, when that is empty, ``unknown``.
    """
    df = _parse_text(df, payload, "_rp")
    df = df.withColumn("_rp_first", P.first_element(F.col("_rp_v"), "$.predictions"))
    label = F.coalesce(P.as_text(F.col("_rp_first")), F.nullif(F.col("_rp_s"), F.lit("")), F.lit(unknown))
    return df.withColumn(out, label).drop("_rp_s", "_rp_v", "_rp_first")


def with_response_label(df: DataFrame, payload: str, out: str = "label") -> DataFrame:
    """Adds the label of a response: predictions[0], else string ``category``, else string
    ``prediction``; null when there is none."""
    df = _parse_text(df, payload, "_rl")
    obj = F.col("_rl_v")
    label = F.coalesce(P.as_text(P.first_element(obj, "$.predictions")),
                       P.string_field(obj, "$.category"), P.string_field(obj, "$.prediction"))
    return df.withColumn(out, label).drop("_rl_s", "_rl_v")


def request_text(payload: Column) -> Column:
    """Column form of the request-text rule, for single expressions."""
    first = P.first_element(P.parse_object(payload), "$.inputs")
    return F.coalesce(P.as_text(first), strip_unicode(payload))


def predicted_label(payload: Column, unknown: str = UNKNOWN_LABEL) -> Column:
    """Column form of the predicted-label rule, for single expressions."""
    first = P.first_element(P.parse_object(payload), "$.predictions")
    return F.coalesce(P.as_text(first), F.nullif(strip_unicode(payload), F.lit("")), F.lit(unknown))


def response_label(payload: Column) -> Column:
    """Column form of the response-label rule, for single expressions."""
    obj = P.parse_object(payload)
    return F.coalesce(P.as_text(P.first_element(obj, "$.predictions")),
                      P.string_field(obj, "$.category"), P.string_field(obj, "$.prediction"))


def decode_capture(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """file_key, line_no and the decoded request and response payloads of each kept line."""
    df = _with_payloads(_with_nodes(_objects(lines, line_col)))
    return df.select("file_key", "line_no", F.col("_req").alias("request_payload"),
                     F.col("_resp").alias("response_payload"))


def parse_capture(lines: DataFrame, unknown: str = UNKNOWN_LABEL, line_col: str = "line") -> DataFrame:
    """Event time, request text, its length and the predicted label of each kept line."""
    df = _with_payloads(_with_nodes(_objects(lines, line_col)))
    df = df.withColumn("event_time", event_time(F.col("_v")))
    df = with_predicted_label(with_request_text(df, "_req"), "_resp", unknown=unknown)
    return df.select("file_key", "line_no", "event_time", "text",
                     code_points(F.col("text")).alias("text_len"), "pred_label")


def with_ticket_text(lines: DataFrame, out: str, line_col: str = "line") -> DataFrame:
    """``lines`` with the request text of each; empty for lines that are not JSON objects."""
    parsed = _parse_text(lines, line_col, "_line").withColumnRenamed("_line_v", "_v")
    return with_request_text(_with_payloads(_with_nodes(parsed)), "_req", out).select(*lines.columns, out)


def parse_capture_legacy(lines: DataFrame, unknown: str = UNKNOWN_LABEL,
                         line_col: str = "line") -> DataFrame:
    """The older reader: top-level fields only, no decoding, plain text left unstripped."""
    v = F.col("_v")
    df = _objects(lines, line_col).withColumns({
        "event_time": F.coalesce(P.string_field(v, "$.eventTime"), F.lit("")),
        "_in_raw": P.field(v, "$.endpointInput.data"),
        "_out_raw": P.field(v, "$.endpointOutput.data"),
    })
    df = df.withColumns({new: F.when(F.is_variant_null(raw), "").otherwise(F.coalesce(P.as_text(F.col(raw)), F.lit("")))
                         for new, raw in (("_in", "_in_raw"), ("_out", "_out_raw"))})
    df = _parse_text(_parse_text(df, "_in", "_li"), "_out", "_lo")
    first_in = P.first_element(F.col("_li_v"), "$.inputs")
    first_out = P.first_element(F.col("_lo_v"), "$.predictions")
    text = F.when(F.col("_li_v").isNotNull(), F.coalesce(P.as_text(first_in), F.col("_li_s"))) \
        .otherwise(F.col("_in"))
    label = (F.when(F.col("_lo_v").isNotNull(), F.coalesce(P.as_text(first_out), F.lit(unknown)))
             .otherwise(F.coalesce(F.nullif(F.col("_lo_s"), F.lit("")), F.lit(unknown))))
    df = df.withColumns({"text": text, "pred_label": label})
    return df.select("file_key", "line_no", "event_time", "text",
                     code_points(F.col("text")).alias("text_len"), "pred_label")


def recent_lines(lines: DataFrame, cutoff: Column, max_files: int | None = None) -> DataFrame:
    """Lines of files modified at or after ``cutoff``; optionally only the newest ``max_files``.

    The time filter reaches the Parquet scan.  With a cap, the newest files
    (ties by file_key) are found on per-file maxima and applied as a broadcast
    semi join of at most ``max_files`` keys.
    """
    recent = lines.where(F.col("file_modified") >= cutoff)
    if max_files is None:
        return recent
    newest = (recent.groupBy("file_key").agg(F.max("file_modified").alias("_fm"))
              .orderBy(F.col("_fm").desc(), F.col("file_key").asc())
              .limit(int(max_files)).select("file_key"))
    return recent.join(F.broadcast(newest), "file_key", "left_semi")


def quality_summary(parsed: DataFrame, unknown: str = UNKNOWN_LABEL) -> list[Column]:
    """Aggregates of input quality: n and the empty, short, mean-length and unknown figures."""
    length = F.col("text_len")
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg((length == 0).cast("double")).alias("empty_ratio"),
        F.avg((length < 5).cast("double")).alias("short_ratio"),
        F.avg(length.cast("double")).alias("mean_len"),
        F.avg((F.col("pred_label") == F.lit(unknown)).cast("double")).alias("unknown_ratio"),
    ]


def label_shares(parsed: DataFrame, unknown: str = UNKNOWN_LABEL) -> DataFrame:
    """Rows and share of each predicted label; a null label counts as unknown.

    Counts are aggregated first, so the total is a window over one row per label.
    """
    counts = (parsed.select(F.coalesce(F.col("pred_label"), F.lit(unknown)).alias("pred_label"))
              .groupBy("pred_label").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("pred_label", "rows", (F.col("rows") / total).alias("share"))
