"""Data quality gate between ingestion and the marts: raw must not be missing any source rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from supplytrace.ingest.watermarks import filter_sources_to_watermarks, get_watermarks
from supplytrace.operators.tables import count_rows
from supplytrace.schema import TableSpec
from supplytrace.session import create_small_df
from supplytrace.sources.dataset import Dataset

ERROR = "ERROR"
WARN = "WARN"


class Check(Protocol):
    """Result of a data quality check on one table."""

    @property
    def severity(self) -> str | None:
        """``ERROR``, ``WARN``, or None if the check passed."""


@dataclass(frozen=True)
class CountCheck:
    """Comparison of the source row count up to the watermark with the distinct id count in raw."""

    table_name: str
    watermark: datetime
    source_rows: int
    raw_distinct_ids: int

    @property
    def difference(self) -> int:
        """Negative if raw is missing rows, positive if it retains rows deleted from the source."""
        return self.raw_distinct_ids - self.source_rows

    @property
    def severity(self) -> str | None:
        """``ERROR`` for missing rows, ``WARN`` for extra ids, or None if the counts match."""
        if self.difference == 0:
            return None
        return ERROR if self.difference < 0 else WARN

    def __str__(self) -> str:
        """Format the result for logs and alerts. Includes only counts, never row data."""
        if self.severity == ERROR:
            return f"{self.table_name}: raw lacks {-self.difference} source rows"
        if self.severity == WARN:
            return (
                f"{self.table_name}: raw has {self.difference} ids more than the source"
            )
        return f"{self.table_name}: raw matches the source"


def check_counts(
    sources: Mapping[TableSpec, DataFrame],
    raws: Mapping[TableSpec, DataFrame],
    state: DataFrame,
) -> list[CountCheck]:
    """Compare source and raw counts per table, using exact distinct counts to avoid false alarms.

    A missing id and a deleted id cancel out here; ``check_keys`` distinguishes them.
    """
    watermarks = get_watermarks(state, sources)
    source_counts = dict(
        count_rows(filter_sources_to_watermarks(sources, watermarks)).collect()
    )
    raw_counts = dict(
        count_rows(
            {spec: raws[spec].select(spec.key).distinct() for spec in sources}
        ).collect()
    )
    return [
        CountCheck(spec.name, ts, source_counts[spec.name], raw_counts[spec.name])
        for spec, ts in watermarks.items()
    ]


def marts_allowed(checks: Sequence[Check]) -> bool:
    """Return whether the marts may be rebuilt. An error on any table blocks all marts."""
    return all(check.severity != ERROR for check in checks)


def build_check_report(spark: SparkSession, checks: Sequence[CountCheck]) -> DataFrame:
    """Return the check results as a DataFrame, with the overall gate result on every row."""
    allowed = marts_allowed(checks)
    return create_small_df(
        spark,
        [
            (
                *astuple(check),
                check.difference,
                not check.severity,
                check.severity,
                allowed,
            )
            for check in checks
        ],
        "table_name string, watermark timestamp, source_rows long, raw_distinct_ids long, difference long,"
        " passed boolean, severity string, marts_allowed boolean",
    )


def raw_matches_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the blocking count check on the current tables without ingesting new data."""
    dataset = Dataset(spark, data_dir)
    return build_check_report(
        spark, check_counts(dataset.sources(), dataset.raws(), dataset.state())
    )
