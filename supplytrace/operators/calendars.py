"""Date filters and date spine generation."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, functions as F

FRIDAY = 5


def filter_rows(
    df: DataFrame, allowed: Mapping[str, Collection], day: str, start: date, end: date
) -> DataFrame:
    """Keep the rows dated from ``start`` to ``end``, inclusive, that match the ``allowed`` values of each column."""
    for name, values in allowed.items():
        df = df.filter(F.col(name).isin(*values))
    return df.filter(F.col(day).between(start, end))


def filter_business_days(df: DataFrame, day: str) -> DataFrame:
    """Keep the rows dated Monday to Friday and add their ``iso_weekday`` (1 to 5). Holidays are not excluded."""
    return df.withColumn("iso_weekday", F.weekday(day) + 1).filter(
        F.col("iso_weekday") <= FRIDAY
    )


def build_date_spine(
    keys: DataFrame, date_col: str, start: date, end: date, step_days: int = 1
) -> DataFrame:
    """Repeat every row for each date from ``start`` to ``end``. The dates are generated inline, without a join."""
    dates = F.sequence(F.lit(start), F.lit(end), F.make_dt_interval(F.lit(step_days)))
    return keys.withColumn(date_col, F.explode(dates))
