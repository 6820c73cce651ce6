"""Timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from paycanon.functions.text import as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Spark's cast also accepts "2026-04" and "T09:41:00" as timestamps, so these patterns validate the format first.
_ISO_TIME = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_LENIENT_DATE = r"\A(?!0000)\d{4}-\d\d?-\d\d?"
_LENIENT_TIME = r"\d\d?:\d\d?:\d\d?"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. Seconds, fraction and offset are optional; the default zone is UTC."""
    local_time = regexp_replace(
        regexp_extract(text, _ISO_TIME, 1), r"\A.{16}\z", "$0:00"
    )
    unadjusted_ts = concat(local_time, lit("Z")).try_cast("timestamp")
    # Apply the offset manually because Java caps zone offsets at 18 hours and ISO does not.
    offset_minutes = when(
        substring(text, -6, 1).isin("+", "-"),
        substring(text, -6, 6).try_cast("interval hour to minute").cast("bigint"),
    ).otherwise(0)
    return timestamp_micros(
        unix_micros(unadjusted_ts) - offset_minutes * (60 * MICROS_PER_SECOND)
    )


def parse_local_time(text: Column, zone: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as local time in ``zone``; fields after the year may have one digit."""
    zoned_text = when(
        text.rlike(rf"{_LENIENT_DATE} {_LENIENT_TIME}\z"), concat(text, lit(f" {zone}"))
    )
    return zoned_text.try_cast("timestamp")


def parse_day_start(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date as midnight UTC; month and day may have one digit."""
    zoned_text = when(
        text.rlike(rf"{_LENIENT_DATE}\z"), concat(text, lit(" 00:00:00Z"))
    )
    return zoned_text.try_cast("timestamp")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3600) * 3600)


def micros_since_midnight(instant: Column | str) -> Column:
    """Return the microseconds elapsed since midnight UTC."""
    return pmod(unix_micros(instant), lit(SECONDS_PER_DAY * MICROS_PER_SECOND))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_to_seconds(micros_between(start, end))


def micros_to_seconds(micros: Column | str) -> Column:
    """Convert microseconds to seconds as a double."""
    return as_column(micros).cast("double") / MICROS_PER_SECOND


def day_start(day: date, offset_days: int = 0) -> datetime:
    """Return midnight UTC on ``day`` plus ``offset_days``. Timestamp filters on it allow predicate pushdown."""
    return datetime.combine(day + timedelta(days=offset_days), time.min, timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is treated as UTC, not as system local time."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
