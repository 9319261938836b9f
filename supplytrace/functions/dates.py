"""Helpers for months, durations and timestamps, all in UTC."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """Return a UTC datetime at the start of the given hour."""
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    """Convert a ``unix_micros`` value to a UTC datetime.

    Timestamps are collected as integers because Spark would otherwise return them in the local time zone.
    """
    return EPOCH + epoch_micros * MICROSECOND


def month_start(day: Column | str = "fecha") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def period() -> Column:
    """Return the business date truncated to the month, aliased as ``periodo``."""
    return month_start().alias("periodo")


def month_number(day: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer partition value, such as 202603."""
    return F.year(day) * 100 + F.month(day)


def month_index(day: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(day) * 12 + F.month(day)


def is_on_day(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range predicate to allow data skipping."""
    start = utc(day.year, day.month, day.day)
    return (F.col(timestamp_col) >= start) & (
        F.col(timestamp_col) < start + timedelta(days=1)
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end``, floored to whole seconds."""
    return floor_divide(micros_between(start, end), 1_000_000)
