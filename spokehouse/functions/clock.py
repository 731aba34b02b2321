"""Date and timestamp helpers that are independent of the session time zone.

The source feeds contain local times without a time zone. Spark's `date_trunc`, `timestamp_diff`
and Python `datetime` literals all convert through the session time zone, where the hour skipped by
daylight saving does not exist. These helpers avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def time_literal(value: date | None) -> Column:
    """Convert a `datetime` to a `timestamp_ntz` literal, or a `date` to a date literal."""
    if isinstance(value, datetime):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value)


def timestamp_array(timestamps: Iterable[datetime]) -> Column:
    """Build an array literal of `timestamp_ntz` values."""
    return F.array(*map(time_literal, timestamps)).cast("array<timestamp_ntz>")


def truncate_to_day(col: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return _to_column(col).cast("date")


def truncate_to_month(col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(col), "month")


def truncate_to_hour(col: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return truncate_to_day(col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(col)
    )


def truncate_to_period(col: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its `period`, with periods aligned to midnight."""
    midnight = truncate_to_day(col).cast("timestamp_ntz")
    interval = F.lit(period)
    return midnight + interval * F.call_function(
        "div", _to_column(col) - midnight, interval
    )


def iso_weekday(col: Column | str) -> Column:
    """Return the ISO day of the week, from Monday = 1 to Sunday = 7."""
    return (F.weekday(truncate_to_day(col)) + 1).cast("long")


def is_weekend(col: Column | str) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday."""
    return iso_weekday(col) >= 6


def add_interval(col: Column | str, interval: timedelta) -> Column:
    """Add `interval` to a timestamp in wall-clock time."""
    return _to_column(col) + F.lit(interval)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return exact fractional seconds from `start` to `end`, negative if `end` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def as_utc_timestamp(col: Column | str) -> Column:
    """Interpret a `timestamp_ntz` as UTC, since streaming watermarks require a zoned timestamp."""
    return F.timestamp_seconds(seconds_between(time_literal(EPOCH), col))
