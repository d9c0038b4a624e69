"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 time string (a trailing Z allowed); bad input gives null.

    So does a time without a date, which would otherwise count as today's.
    """
    return F.when(text.rlike(r"^\s*[+-]?\d{4,}"), F.try_to_timestamp(text))


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """A run parameter such as '2024-05-01T00:00:00Z' as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def instant_literal(value: str | dt.datetime) -> Column:
    """A UTC instant as a timestamp literal built from epoch microseconds."""
    moment = parse_instant(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def iso_z(value: str | dt.datetime) -> str:
    """Format a UTC instant as 'YYYY-MM-DDTHH:MM:SSZ'."""
    return parse_instant(value).strftime("%Y-%m-%dT%H:%M:%SZ")
