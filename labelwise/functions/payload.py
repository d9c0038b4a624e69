"""JSON payload expressions for endpoint capture lines.

Lines and payloads are parsed once into Spark's VARIANT type, so every field
lookup afterwards reads the binary encoding instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelwise.functions.text import strip_unicode


def parse_object(text: Column) -> Column:
    """The text parsed as a JSON object, else null.

    Blank text, invalid JSON, arrays, scalars and objects followed by stray
    characters all give null.
    """
    stripped = strip_unicode(text)
    parsed = F.try_parse_json(stripped)
    return F.when(stripped.startswith("{") & stripped.endswith("}"), parsed)


def is_object(node: Column) -> Column:
    """True when a VARIANT value is a JSON object."""
    return F.coalesce(F.schema_of_variant(node).startswith("OBJECT<"), F.lit(False))


def is_nonempty_object(node: Column) -> Column:
    return is_object(node) & (F.schema_of_variant(node) != F.lit("OBJECT<>"))


def is_string(node: Column) -> Column:
    return F.coalesce(F.schema_of_variant(node) == F.lit("STRING"), F.lit(False))


def field(node: Column, path: str) -> Column:
    """A nested VARIANT field by JSON path; absent gives null."""
    return F.try_variant_get(node, path, "variant")


def string_field(node: Column, path: str) -> Column:
    """A field's value when it is a JSON string, else null."""
    value = field(node, path)
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def first_element(node: Column, path: str) -> Column:
    """First element of the array at ``path`` when it is a non-empty array, else null."""
    items = F.try_variant_get(node, path, "array<variant>")
    return F.when(F.size(items) > 0, F.get(items, 0))


def as_text(value: Column) -> Column:
    """A VARIANT value as text: strings as they are, anything else as JSON text."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string")).otherwise(F.to_json(value))


def decode_payload(data: Column, encoding: Column) -> Column:
    """A capture node's payload from its ``data`` string and ``encoding``; never null.

    ``encoding`` equal to 'base64' in any case means base64-decode and replace
    invalid UTF-8 with U+FFFD; invalid base64, missing or non-string data gives
    ''.  Other or missing encodings pass the data through.
    """
    decoded = F.make_valid_utf8(F.try_to_binary(data, F.lit("base64")).cast("string"))
    value = F.when(F.upper(encoding) == F.lit("BASE64"), decoded).otherwise(data)
    return F.coalesce(value, F.lit(""))


def decode_data(node: Column) -> Column:
    """``decode_payload`` of a node's string ``data`` and ``encoding`` fields."""
    return decode_payload(string_field(node, "$.data"), string_field(node, "$.encoding"))
