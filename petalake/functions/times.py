"""UTC timestamp conversion, bucketing, parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        moment.replace(tzinfo=timezone.utc)
        if moment.tzinfo is None
        else moment.astimezone(timezone.utc)
    )


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal that is independent of the system time zone."""
    return lit(as_utc(moment))


def bucket_start(moment: Column, width: timedelta = DAY) -> Column:
    """Floor a timestamp to its bucket start. Buckets begin at multiples of ``width`` since the Unix epoch."""
    micros = unix_micros(moment)
    return timestamp_micros(micros - pmod(micros, lit(width // MICROSECOND)))


def shift_timestamp(moment: Column, offset: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(moment) + offset // MICROSECOND)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / DAY.total_seconds()).cast("int")
    )


def format_utc(moment: Column, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` does not accept a time zone."""
    options = {"timeZone": "UTC", "timestampFormat": pattern, "sep": "\t"}
    return when(moment.isNotNull(), to_csv(struct(moment), options))


def parse_utc(text: Column) -> Column:
    """Parse an ISO string without a time zone as UTC, returning null if invalid (e.g. February 30 or year 0)."""
    return when(~text.startswith("0000"), concat(text, lit("Z")).try_cast("timestamp"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision; negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
