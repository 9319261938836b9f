"""Smoke test for a deployment or restore: verify that every table exists and has the expected row count."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import period
from supplytrace.marts.gaps import sum_by_stage
from supplytrace.marts.indicators import build_indicators
from supplytrace.marts.publishing import EVENT_MART, GAP_MART, INDICATOR_MART, Marts
from supplytrace.operators.tables import count_rows, union_with_table_name, union_all
from supplytrace.recovery.audits import audit_archive
from supplytrace.schema import DELIVERIES, PURCHASES, STAGES
from supplytrace.session import create_small_df
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCountCheck:
    """A table's actual row count and its expected count, if specified."""

    table_name: str
    row_count: int
    expected: int | None

    @property
    def ok(self) -> bool:
        """Whether the row count equals the expected count or, if none is specified, the table is non-empty."""
        return (
            self.row_count > 0
            if self.expected is None
            else self.row_count == self.expected
        )


def check_row_counts(
    warehouse: Warehouse, expected_counts: Mapping[str, int]
) -> list[RowCountCheck]:
    """Check the row counts of all ``raw.<table>`` and ``marts.<mart>`` tables. An unpublished mart has 0 rows."""
    mart_tables = {
        f"marts.{name}": table for name, table in Marts(warehouse).tables.items()
    }
    raw_tables = {f"raw.{stage}": df for stage, df in warehouse.raws().items()}
    published_marts = {
        name: table.read() for name, table in mart_tables.items() if table.note()
    }
    counts = dict(count_rows(raw_tables | published_marts).collect())
    return [
        RowCountCheck(name, counts.get(name, 0), expected_counts.get(name))
        for name in (*raw_tables, *mart_tables)
    ]


def summarize_checks(checks: Sequence[RowCountCheck]) -> str:
    """Return a one-line summary naming every table that failed its check."""
    failed_tables = [check.table_name for check in checks if not check.ok]
    return (
        f"Unexpected row counts in {', '.join(failed_tables)}"
        if failed_tables
        else "All tables have their rows."
    )


def find_inconsistent_months(marts: Marts) -> DataFrame:
    """Return the months whose indicators differ depending on which of the three marts they are derived from.

    The marts are replaced sequentially, so a run interrupted between two of them leaves them inconsistent.
    """
    monthly_totals_df = (
        marts.read(EVENT_MART)
        .groupBy(period())
        .agg(*sum_by_stage(STAGES, table="origen_tabla"))
    )
    indicator_dfs = [
        build_indicators(monthly_totals_df),
        build_indicators(marts.read(GAP_MART)),
        marts.read(INDICATOR_MART),
    ]
    match_counts_df = (
        union_all(indicator_dfs)
        .groupBy("periodo", "indicador", "numerador", "denominador")
        .count()
    )
    return (
        match_counts_df.filter(F.col("count") != len(indicator_dfs))
        .select("periodo")
        .distinct()
    )


def find_storage_issues(marts: Marts) -> list[str]:
    """Report builds to remove: unfinished ones, and old plaintext ones left after enabling pseudonymization."""
    events_table = marts.tables[EVENT_MART]
    unfinished_paths = [
        path for table in marts.tables.values() for path in table.unfinished_versions()
    ]
    replaced_versions = (
        events_table.replaced_versions()
        if events_table.note().get("pseudonyms")
        else []
    )
    return [
        *(f"The build {path} is unfinished" for path in unfinished_paths),
        *(
            f"The old build {version.path} holds plain chart numbers"
            for version in replaced_versions
            if not version.note.get("pseudonyms")
        ),
    ]


def find_warehouse_issues(
    warehouse: Warehouse, expected_counts: Mapping[str, int]
) -> list[str]:
    """Return one message per issue found in the warehouse's row counts, archive and marts."""
    checks = check_row_counts(warehouse, expected_counts)
    marts = Marts(warehouse)
    issues = [] if all(check.ok for check in checks) else [summarize_checks(checks)]
    audits_df = union_with_table_name(
        {
            stage: audit_archive(warehouse.archive(stage), raw_df)
            for stage, raw_df in warehouse.raws().items()
        }
    )
    for table, batch_count in sorted(
        audits_df.filter("archive_rows < raw_rows")
        .groupBy("table_name")
        .count()
        .collect()
    ):
        issues.append(f"{batch_count} batches of raw.{table} are not fully archived")
    if all(table.note() for table in marts.tables.values()) and (
        month_count := find_inconsistent_months(marts).count()
    ):
        issues.append(f"The marts disagree on {month_count} months")
    return issues + find_storage_issues(marts)


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the raw tables and check all row counts.

    Purchases and deliveries are expected to have the row counts of a single initial load.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.working_copy(dataset)
    Marts(warehouse).rebuild(warehouse.raws())
    source_counts = count_rows(dataset.sources(PURCHASES, DELIVERIES)).collect()
    checks = check_row_counts(
        warehouse, {f"raw.{name}": row_count for name, row_count in source_counts}
    )
    log.log(
        logging.INFO if all(check.ok for check in checks) else logging.WARNING,
        summarize_checks(checks),
    )
    return create_small_df(
        spark,
        [(*astuple(check), check.ok) for check in checks],
        "table_name string, row_count long, expected long, ok boolean",
    )
