"""Normalization of manually entered text for comparison."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _normalize_nfc(text: Column) -> Column:
    """Apply Unicode NFC normalization with a pandas UDF, since Spark has no built-in equivalent."""
    return F.pandas_udf(lambda series: series.str.normalize("NFC"), "string")(text)


def normalize_label(text: Column) -> Column:
    """Normalize to NFC, lowercase, collapse repeated spaces and trim.

    This uses a pandas UDF, so apply it to distinct values rather than to every row.
    """
    return F.trim(F.regexp_replace(F.lower(_normalize_nfc(text)), " +", " "))


def normalize_name(text: Column) -> Column:
    """Lowercase and remove all spaces, preserving accents."""
    return F.replace(F.lower(text), F.lit(" "), F.lit(""))


def digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")
