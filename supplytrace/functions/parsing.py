"""Strict parsers for text exports. Each returns null for invalid input instead of failing the job.

Spark's casts alone are too lenient for a backfill: they trim spaces, and accept ``2025-01`` and ``1e3``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from supplytrace.schema import QUANTITY

# Accepted formats. Year 0 is invalid, and UTC offsets cannot exceed 18 hours.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
UTC_OFFSET_PATTERN = r"[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
NUMBER_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, DATE_PATTERN).try_cast("date")


def parse_quantity(text: Column) -> Column:
    """Parse a plain decimal with up to ten integer digits and two decimal places."""
    return _null_unless_matches(text, NUMBER_PATTERN).try_cast(QUANTITY)


def parse_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with optional fractional seconds and offset (default UTC)."""
    return _null_unless_matches(
        text, f"{DATE_PATTERN} {TIME_PATTERN}({UTC_OFFSET_PATTERN})?"
    ).try_cast("timestamp")
