"""Plan backup retention so that every retained backup stays restorable, and flag overdue backups."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from supplytrace.functions.dates import to_micros, micros_between
from supplytrace.ingest.snapshots import RETENTION

# A nightly backup is overdue after 24 hours plus a 3-hour grace period.
MAX_BACKUP_INTERVAL = timedelta(hours=27)


def plan_retention(
    catalog_df: DataFrame,
    as_of: datetime,
    rules: Mapping[str, tuple[str, int]] = RETENTION,
    max_gap: timedelta = MAX_BACKUP_INTERVAL,
    chained: bool = False,
) -> DataFrame:
    """Add ``status`` and ``next_overdue`` to a backup catalog with ``table_name``, ``taken_at`` and ``base_at``.

    The last backup in each of the most recent days, weeks or months that have backups is ``kept``. Its
    dependencies are ``kept_as_base``: the full backup at ``base_at`` and, if ``chained``, the incremental
    backups in between. All others are ``expired``. This function does not delete anything.
    """
    # Each table has about one backup per day, so window partitions stay small regardless of warehouse size.
    table_window = Window.partitionBy("table_name")
    next_taken_at = F.lead("taken_at").over(table_window.orderBy("taken_at"))

    def is_retained(unit: str, num_periods: int) -> Column:
        period_start = F.date_trunc(unit, "taken_at")
        is_recent = (
            F.dense_rank().over(table_window.orderBy(period_start.desc()))
            <= num_periods
        )
        return is_recent & ~F.date_trunc(unit, next_taken_at).eqNullSafe(period_start)

    chain_window = Window.partitionBy("table_name", "base_at").orderBy(
        F.desc("taken_at")
    )
    is_dependency = F.max("is_kept").over(chain_window) & (
        F.lit(chained) | (F.col("taken_at") == F.col("base_at"))
    )
    status = (
        F.when(F.col("is_kept"), "kept")
        .when(is_dependency, "kept_as_base")
        .otherwise("expired")
    )
    is_overdue = micros_between(
        "taken_at", F.coalesce(next_taken_at, F.lit(as_of))
    ) > to_micros(max_gap)
    flagged_df = catalog_df.withColumn(
        "is_kept",
        F.array_max(F.array(*[is_retained(*rule) for rule in rules.values()])),
    )
    return flagged_df.select(
        *catalog_df.columns, status.alias("status"), is_overdue.alias("next_overdue")
    )
