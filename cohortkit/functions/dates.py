"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_HOUR = 3_600_000_000


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return trunc(utc_day(timestamp), "month")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours between two timestamps, unaffected by daylight saving time."""
    return (unix_micros(end) - unix_micros(start)) / MICROSECONDS_PER_HOUR
