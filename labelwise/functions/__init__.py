"""Column expressions shared by the operators; all run inside the JVM except
the small tail functions in ``stats`` that act on one summary row."""

from labelwise.functions.hashing import rank_bucket, seeded_rank_key
from labelwise.functions.text import (
    TOKEN_PATTERN,
    WHITESPACE_CHARS,
    code_points,
    has_visible_char,
    is_blank,
    length_band,
    strip_unicode,
    tokens,
)
from labelwise.functions.time import instant_literal, iso_z, parse_instant, parse_iso, utc_date

__all__ = [
    "TOKEN_PATTERN", "WHITESPACE_CHARS", "code_points", "has_visible_char", "is_blank",
    "length_band", "strip_unicode", "tokens", "rank_bucket", "seeded_rank_key",
    "instant_literal", "iso_z", "parse_instant", "parse_iso", "utc_date",
]
