"""Timestamp helpers. Values are `timestamp_ntz` in UTC, independent of the session time zone."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from docvec.settings import as_utc

# Accepted ISO 8601 formats: a date, or a date and time with optional fractional seconds and offset.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_OFFSET = r"Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIME = f"{_DATE}(?:{_TIME}(?:{_OFFSET})?)?"
_UTC_TIME = f"{_DATE}(?:{_TIME}(?:Z|[+]00:00)?)?"


def time_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a `timestamp_ntz` literal in UTC."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def time_column(timestamp: datetime | Column) -> Column:
    """Convert a datetime to a literal column, or return an existing column unchanged."""
    return time_literal(timestamp) if isinstance(timestamp, datetime) else timestamp


def parse_iso_datetime(text: str) -> datetime:
    """Parse an ISO timestamp to UTC. Raises ValueError where `parse_iso` would return null."""
    if not re.fullmatch(_ISO_TIME, text):
        raise ValueError(f"{text!r} is not an ISO time")
    return as_utc(datetime.fromisoformat(text))


def parse_iso(text: Column) -> Column:
    """Parse ISO timestamps to UTC, returning null if invalid. A missing offset means UTC."""
    local_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    utc_time = F.when(text.rlike(rf"\A{_UTC_TIME}\z"), text.try_cast("timestamp_ntz"))
    return utc_time.when(text.rlike(rf"\A{_ISO_TIME}\z"), local_time - offset)


def format_iso(timestamp: Column) -> Column:
    """Format as YYYY-MM-DDTHH:MM:SS, with six fractional digits unless they are all zero."""
    text = F.translate(timestamp.cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def from_epoch_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to a UTC timestamp."""
    return F.timestamp_add("MILLISECOND", millis, time_literal(datetime(1970, 1, 1)))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds from `start` to `end`; negative if `end` is earlier."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / 1e6
