"""Text column expressions: Unicode stripping, blank checks, tokens, lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() treats as whitespace, as a Java regex
# class body: tab to carriage return, the four separator controls 1C-1F, space,
# next line, no-break space, ogham space, the en quad to hair space range, line
# and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CHARS = (
    "\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)

# Training tokens: maximal runs of two or more Unicode letters, digits or
# underscores, taken from the lower-cased text.
TOKEN_PATTERN = "[\\p{L}\\p{N}_]{2,}"

_NON_BLANK_PATTERN = f"[^{WHITESPACE_CHARS}]"

# The same characters spelled out one by one, for character-set trimming.
WHITESPACE_SET = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (null stays null).

    A character-set trim, linear in the blanks removed; no regular expression.
    """
    return F.btrim(col, F.lit(WHITESPACE_SET))


def has_visible_char(col: Column) -> Column:
    """True when the text holds a character that is not Unicode whitespace."""
    return col.rlike(_NON_BLANK_PATTERN)


def is_blank(col: Column) -> Column:
    """True for null text or text made only of Unicode whitespace."""
    return col.isNull() | ~has_visible_char(col)


def code_points(col: Column) -> Column:
    """Length in Unicode code points; null text counts as 0."""
    return F.coalesce(F.char_length(col), F.lit(0)).cast("int")


def tokens(col: Column) -> Column:
    """Array of training tokens of a text; null text gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def length_band(length: Column) -> Column:
    """Band of a text length: 'empty' (0), 'short' (1 to 4), 'normal' (5 or more)."""
    return (F.when(length == 0, F.lit("empty"))
            .when(length < 5, F.lit("short"))
            .otherwise(F.lit("normal")))
