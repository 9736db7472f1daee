"""UTC date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, using intervals of `seconds` from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, 86_400))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC."""
    return F.pmod(time_bucket(timestamp, 3_600), F.lit(24))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def week_label(timestamp: Column | str) -> Column:
    """Return `utc_week` as a sortable partition string. PySpark cannot collect dates before year 1000."""
    return utc_week(timestamp).cast("string")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
