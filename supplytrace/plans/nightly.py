"""The nightly pipeline: record source row counts, load incrementally, validate raw tables, then rebuild the marts.

Every step is idempotent, so rerun the pipeline to recover from any failure.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum, auto

from pyspark.sql import DataFrame, SparkSession

from supplytrace.functions.privacy import NO_PSEUDONYMIZATION, PrivacyConfig
from supplytrace.ingest.incremental import (
    DEFAULT_LOAD_OPTIONS,
    LoadResult,
    LoadOptions,
    Source,
    resolve_sources,
    ingest_tables,
)
from supplytrace.ingest.repair import repair_tables
from supplytrace.ingest.retries import NO_RETRIES, RetryPolicy
from supplytrace.ingest.row_counts import record_row_counts
from supplytrace.marts.events import build_events
from supplytrace.marts.gaps import build_gaps
from supplytrace.marts.indicators import build_indicators
from supplytrace.marts.publishing import GAP_MART, INDICATOR_MART, Marts
from supplytrace.quality.gate import ERROR, WARN, Check, check_counts, marts_allowed
from supplytrace.quality.reconciliation import check_keys
from supplytrace.schema import Stage
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOG_LEVELS = {ERROR: logging.ERROR, WARN: logging.WARNING, None: logging.INFO}


class ValidationMode(StrEnum):
    """How the raw tables are validated before the marts are built.

    ``COUNTS`` is the cheapest, but a deleted id can mask a missing one. ``IDS`` reconciles individual ids.
    ``REPAIR`` also reconciles ids, then reloads every missing or incorrect row and validates again.
    """

    COUNTS = auto()
    IDS = auto()
    REPAIR = auto()


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. It contains only names and counts, so it is safe to send to external monitoring."""

    checks: Sequence[Check]
    published: Mapping[str, int]
    loads: Sequence[LoadResult] = ()
    repairs: Sequence[LoadResult] = ()

    @property
    def succeeded(self) -> bool:
        """False if a raw table was missing rows, in which case the previous marts are still in place."""
        return marts_allowed(self.checks)

    def __str__(self) -> str:
        lines = [str(load) for load in self.loads]
        lines += [
            f"{repair.spec}: repaired {repair.rows} rows" for repair in self.repairs
        ]
        lines += [
            f"{check.severity} {check}" for check in self.checks if check.severity
        ]
        lines += [
            f"{mart}: published {row_count} rows"
            for mart, row_count in self.published.items()
        ]
        return "\n".join(
            [*lines, "The run succeeded." if self.succeeded else "The run failed."]
        )


def check_raw(
    warehouse: Warehouse,
    sources: Mapping[Stage, Source],
    gate: ValidationMode,
    retry_policy: RetryPolicy,
) -> Sequence[Check]:
    """Validate all raw tables against their sources and log the results."""
    raw_tables = warehouse.raws()
    state = warehouse.state.read()
    validate = check_counts if gate == ValidationMode.COUNTS else check_keys
    checks, _ = retry_policy.run(
        "check raw", lambda: validate(resolve_sources(sources), raw_tables, state)
    )
    for check in checks:
        log.log(LOG_LEVELS[check.severity], "%s", check)
    return checks


def rebuild_if_complete(
    warehouse: Warehouse,
    sources: Mapping[Stage, Source],
    privacy: PrivacyConfig = NO_PSEUDONYMIZATION,
    retry_policy: RetryPolicy = NO_RETRIES,
    gate: ValidationMode = ValidationMode.COUNTS,
) -> RunReport:
    """Validate all raw tables and rebuild the marts only if no rows are missing."""
    checks = check_raw(warehouse, sources, gate, retry_policy)
    return RunReport(
        checks,
        (
            Marts(warehouse).rebuild(warehouse.raws(), privacy)
            if marts_allowed(checks)
            else {}
        ),
    )


def run_nightly(
    warehouse: Warehouse,
    sources: Mapping[Stage, Source],
    privacy: PrivacyConfig = NO_PSEUDONYMIZATION,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    count_sources: Mapping[Stage, Source] | None = None,
    gate: ValidationMode = ValidationMode.COUNTS,
) -> RunReport:
    """Run the full pipeline. The marts are rebuilt even if nothing was loaded, so logic changes take effect.

    ``count_sources`` optionally provides the same sources in a form that is cheaper to count, as a database can.
    """
    sources_to_count = count_sources or sources
    retry_policy = options.retries
    repairs = []
    retry_policy.run(
        "count the sources",
        lambda: record_row_counts(warehouse, resolve_sources(sources_to_count)),
    )
    loads = ingest_tables(warehouse, sources, options)
    if gate == ValidationMode.REPAIR:
        check_raw(warehouse, sources, gate, retry_policy)
        repairs, _ = retry_policy.run(
            "repair raw", lambda: repair_tables(warehouse, resolve_sources(sources))
        )
    report = rebuild_if_complete(
        warehouse,
        sources_to_count if gate == ValidationMode.COUNTS else sources,
        privacy,
        retry_policy,
        gate,
    )
    return replace(report, loads=loads, repairs=repairs)


def nightly_ingest_and_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on a working copy of the warehouse. Return the gap mart, or no rows if the run fails."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.working_copy(dataset)
    if run_nightly(warehouse, dataset.sources()).succeeded:
        return Marts(warehouse).read(GAP_MART).drop("_built_at")
    return build_gaps(build_events(warehouse.raws())).limit(0)


def first_run_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load into an empty warehouse. Return the indicators, or no rows if the run fails."""
    warehouse = Warehouse.scratch(spark)
    if run_nightly(warehouse, Dataset(spark, data_dir).sources()).succeeded:
        return Marts(warehouse).read(INDICATOR_MART).drop("definicion", "_built_at")
    return (
        build_indicators(build_gaps(build_events(warehouse.raws())))
        .drop("definicion")
        .limit(0)
    )
