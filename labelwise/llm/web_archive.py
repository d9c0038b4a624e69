"""Web archives (WARC) of crawled pages, and the ordered index of their captures.

Records are built with Spark functions and written by its text writer, whose line
separator is the blank line that ends a WARC record; every file is a gzip-compressed
archive.  Of pages with equal payloads one is stored, the others are revisit records.
The reader streams the files and keeps one record at a time.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.capture_index import merged_index
from labelwise.llm.staging import frame_of, small_side, staged
from labelwise.session import fresh_dir, ship_package
from labelwise.tables import read_table

BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Capture time of pages that come without one.
NO_TIME = "1970-01-01T00:00:00Z"
CAPTURES = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, archive string, offset long")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    hexed = F.sha1(F.encode(payload, "UTF-8"))
    quarters = [F.lpad(F.conv(F.substring(hexed, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*quarters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", time_col: str | None = None) -> None:
    """Write one record per page to gzip-compressed archives below ``path``.

    Of equal payloads, that with the smallest id is a response, and so are rows that
    repeat its id; the others are revisits of it.  A null payload is empty, a null URL
    an empty target, and pages without an id are all responses.  Line breaks in a URL
    become spaces.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(url_col, F.lit("")).alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"),
                        (F.col(time_col) if time_col else F.lit(NO_TIME)).alias("time"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload")))
    first = (rows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where("first < last").select("digest", "first"))
    rows = rows.join(small_side(staged(first, "repeated-payloads")), "digest", "left")
    revisit = F.coalesce(F.col("first") < F.col("id"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    urn = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    size = F.octet_length("payload").cast("string")
    record = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))), line("WARC-Date", F.col("time")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), line("X-Payload-Length", size),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("first"))), line("WARC-Profile", F.lit(REVISIT_PROFILE))))
        .otherwise(""),
        line("Content-Length", F.when(revisit, "0").otherwise(size)), F.lit(BLANK_LINE),
        F.when(revisit, "").otherwise(F.col("payload")))
    rows.select(record).write.option("lineSep", BLANK_LINE).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top-level domain down, then the rest."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def records(pieces: Iterator[tuple[str, str]]) -> Iterator[tuple[str, int, dict[str, str], bytes]]:
    """Archive, offset, header fields and block of each record.

    ``pieces`` are (archive, text between blank lines), in order.
    """
    archive, offset, data, mark = None, 0, b"", BLANK_LINE.encode()
    header, need = None, 0
    held: list[bytes] = []
    size = 0
    for name, piece in pieces:
        if name != archive:
            archive, offset, held, size, header = name, 0, [], 0, None
        held += [piece.encode(), mark]
        size += len(held[-2]) + len(mark)
        while size:
            if header is None:
                data = b"".join(held)
                top = data.partition(mark)[0]
                if not top:  # the end of a file whose last payload ends with a line break
                    break
                header = dict(x.split(": ", 1) for x in top.decode().split("\r\n")[1:])
                need = len(top) + 2 * len(mark) + int(header["Content-Length"])
            if size < need:
                break
            data = b"".join(held)
            start = data.index(mark) + len(mark)
            yield archive, offset, header, data[start:need - len(mark)]
            offset, held, size, header = offset + need, [data[need:]], size - need, None


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``; lengths and digests are of the full payload.

    A stored payload that does not have its stated length and digest is an error.
    """
    ship_package(spark)

    def rows(frames):
        def pieces():
            for frame in frames:
                yield from zip(frame["archive"], frame["value"])

        number = lambda urn: int(digits) if (digits := urn[10:-1]) else None
        out = []
        for archive, offset, head, block in records(pieces()):
            refers = head.get("WARC-Refers-To")
            stated = (int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:"))
            if head["WARC-Type"] == "response" and stated != (len(block), b32encode(sha1(block).digest()).decode()):
                raise ValueError(f"damaged payload in {archive} at {offset}: {head['WARC-Record-ID']}")
            out.append((url_key(head["WARC-Target-URI"]), head["WARC-Date"], number(head["WARC-Record-ID"]), *stated,
                        head["WARC-Type"], number(refers) if refers else None, archive, offset))
            if len(out) == 10_000:
                yield captures(out)
                out = []
        yield captures(out)

    names = [c.split()[0] for c in CAPTURES.split(", ")]
    captures = lambda out: frame_of(out, names, {"page_id", "payload_bytes", "refers_to", "offset"})
    text = spark.read.option("lineSep", BLANK_LINE).text(path)
    return text.select(F.col("_metadata.file_name").alias("archive"), "value").mapInPandas(rows, CAPTURES)


def page_archive_index(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back and list all captures by URL key and time."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), path)
    index = merged_index(read_captures(spark, path), ["url_key", "captured_at", "archive", "offset"])
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
                        "captured_at", "archive", "offset")
