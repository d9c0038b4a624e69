"""Erase the tickets of customers who ask for it from the logs that hold their texts.

The prediction log and the corrections share request ids, so a ticket goes from both once
either text names a listed customer.  Captured requests have no request id; each line is
judged by itself, also where the text is encoded.

The stores are rewritten to a new folder.  The old one stays until its owner removes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators.capture import with_ticket_text
from labelwise.operators.joins import bounded_broadcast
from labelwise.session import fresh_dir
from labelwise.tables import read_table, spread

#: The customers' addresses as a regular expression: even numbers of the sample warehouse.
LISTED_ADDRESSES = r"user[0-9]*[02468]@mail\.example\.invalid"

#: Stores with a request id: their text, and the column that names a line's file or batch.
TICKET_STORES = {"inference_log": ("input_text", "file_key"), "correction_batches": ("text", "batch_key")}
CAPTURES = "capture_lines"


class AddressLeft(RuntimeError):
    """A rewritten store still holds a listed address."""


def names_customer(text: Column, addresses: str) -> Column:
    """Whether a text holds a listed address, in any ASCII case; false for null.

    A letter or digit right beside it makes another address of it.
    """
    return F.coalesce(text.rlike(rf"(?i)(?<![\p{{L}}\p{{Nd}}])(?:{addresses})(?![\p{{L}}\p{{Nd}}])"), F.lit(False))


def _only(rows: DataFrame, flag: Column) -> DataFrame:
    """Rows for which ``flag`` holds.

    A generator, because a filter would be moved before the parsing steps and repeat them.
    """
    return rows.withColumn("_kept", F.explode(F.when(flag, F.array(F.lit(True))))).drop("_kept")


def _captures(spark: SparkSession, tables: str, addresses: str, listed: bool) -> DataFrame:
    """The capture lines that name a listed customer, or the others."""
    lines = spread(read_table(spark, tables, CAPTURES))
    named = names_customer(F.col("line"), addresses) | names_customer(F.col("_ticket"), addresses)
    return _only(with_ticket_text(lines, "_ticket"), named if listed else ~named).select(*lines.columns)


def _receipt(rows: DataFrame, store: str, key: str) -> DataFrame:
    return (rows.groupBy(F.lit(store).alias("store"), F.col(key).alias("file_key"), "line_no")
            .agg(F.count(F.lit(1)).alias("copies")))


def erase_tickets(spark: SparkSession, tables: str, out: str, addresses: str = LISTED_ADDRESSES) -> DataFrame:
    """Write the three stores below ``out`` without the listed customers' tickets.

    Returns the receipt, also kept in ``<out>/erased.parquet``: store, file_key (the batch for
    corrections), line_no and copies, the rows erased under that key.  Kept rows are unchanged,
    repeated ones included.  Raises ``AddressLeft`` if the written stores still name a listed
    customer.
    """
    stores = {name: read_table(spark, tables, name) for name in TICKET_STORES}
    named = {name: names_customer(F.col(text), addresses) for name, (text, _) in TICKET_STORES.items()}
    ids = reduce(DataFrame.union, [rows.where(named[name]).select("request_id") for name, rows in stores.items()])
    ids = bounded_broadcast(ids.where("request_id is not null").distinct().checkpoint())

    receipts = [_receipt(_captures(spark, tables, addresses, listed=True), CAPTURES, "file_key")]
    for name, (_, key) in TICKET_STORES.items():
        rows = stores[name]
        without_id = rows.where(F.col("request_id").isNull() & named[name])
        receipts.append(_receipt(rows.join(ids, "request_id", "left_semi").select(*rows.columns).union(without_id), name, key))
        kept = rows.where(~named[name]).join(ids, "request_id", "left_anti").select(*rows.columns)
        kept.write.parquet(f"{out}/{name}.parquet")
    _captures(spark, tables, addresses, listed=False).write.parquet(f"{out}/{CAPTURES}.parquet")
    reduce(DataFrame.union, receipts).write.parquet(f"{out}/erased.parquet")

    left = [name for name, (text, _) in TICKET_STORES.items()
            if not read_table(spark, out, name).where(names_customer(F.col(text), addresses)).isEmpty()]
    if left or not _captures(spark, out, addresses, listed=True).isEmpty():
        raise AddressLeft(f"listed addresses are left in {', '.join(left or [CAPTURES])} below {out}")
    return read_table(spark, out, "erased")


def erase_customer_data(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The lines that an erasure run removes from the prediction log, corrections and captures."""
    return erase_tickets(spark, tables, out_dir or fresh_dir(spark, "erasure"))
