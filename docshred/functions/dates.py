"""Date expressions whose results do not depend on the session's time zone or ANSI mode."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    substring_index,
    trunc,
    unix_micros,
    when,
)

UNKNOWN_MONTH = "unknown"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_strict_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null for any other input."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def month_label(date: Column) -> Column:
    """Format a date as yyyy-MM, or return ``unknown`` for null."""
    return coalesce(substring_index(date.cast("string"), "-", 2), lit(UNKNOWN_MONTH))
