"""Disaster recovery drills. They write only to scratch tables, and their durations estimate real recovery time."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, functions as F

from supplytrace.functions.dates import is_on_day
from supplytrace.recovery.audits import compare_restore
from supplytrace.recovery.backups import BackupStore
from supplytrace.recovery.replay import replay_day
from supplytrace.schema import TableSpec
from supplytrace.sources.table import RAW_MONTH, StoredTable
from supplytrace.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DrillResult:
    """Result of a recovery drill: recovered row count, count of missing or extra rows, and elapsed time."""

    subject: str
    recovered_rows: int
    differing_rows: int
    seconds: float

    @property
    def passed(self) -> bool:
        """Whether the recovered rows match raw exactly."""
        return self.differing_rows == 0

    def __str__(self) -> str:
        outcome = (
            "identical with raw"
            if self.passed
            else f"{self.differing_rows} rows differ from raw"
        )
        return f"{self.subject}: {self.recovered_rows} rows in {self.seconds:.1f} s, {outcome}"


def run_restore_drill(
    warehouse: Warehouse, spec: TableSpec, backups: BackupStore, month: int
) -> DrillResult:
    """Restore one month (e.g. 202603) and compare it with raw as of the backup."""
    is_backed_up = (F.col(RAW_MONTH) == month) & (
        F.col("_ingested_at") <= backups.reach()
    )
    expected_df = (
        warehouse.raw(spec).scan().filter(is_backed_up).select(*spec.raw_schema.names)
    )
    return _run_drill(
        f"{spec}, restore of {month}",
        spec,
        expected_df,
        partial(backups.restore_month, month=month),
    )


def run_replay_drill(warehouse: Warehouse, spec: TableSpec, day: date) -> DrillResult:
    """Replay the archived batches for one ingestion date and compare them with raw."""
    expected_df = warehouse.raw(spec).read().filter(is_on_day("_ingested_at", day))
    return _run_drill(
        f"{spec}, replay of {day}",
        spec,
        expected_df,
        partial(replay_day, warehouse.archive(spec), day=day),
    )


def _run_drill(
    subject: str,
    spec: TableSpec,
    expected_df: DataFrame,
    recover: Callable[[StoredTable], None],
) -> DrillResult:
    target = Warehouse.scratch(expected_df.sparkSession).raw(spec)
    start_time = time.monotonic()
    recover(target)
    elapsed_seconds = time.monotonic() - start_time
    diff_df = compare_restore(expected_df, target.read())
    recovered_count, diff_count = diff_df.agg(
        F.sum("restored_rows"), F.expr("sum(only_in_raw + only_in_restored)")
    ).first()
    return DrillResult(subject, recovered_count or 0, diff_count or 0, elapsed_seconds)
