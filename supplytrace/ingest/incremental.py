"""Incremental ingestion: write source rows after the watermark to the archive, then to raw, then commit to the state log.

The watermark is committed last, so a load that fails before that is simply repeated by the next run.
Rows appended to raw twice are harmless, because readers deduplicate to one version per id.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, functions as F

from supplytrace.functions.dates import from_micros, to_micros
from supplytrace.ingest.retries import NO_RETRIES, IncompleteExtractError, RetryPolicy
from supplytrace.ingest.watermarks import (
    commit_watermark,
    next_ingest_time,
    read_watermark,
)
from supplytrace.schema import TableSpec
from supplytrace.session import run_in_parallel
from supplytrace.sources.archive import Batch
from supplytrace.sources.database import DatabaseTable
from supplytrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A DataFrame, or a callable that connects to the source and returns its current contents.
Source = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class LoadOptions:
    """Options for an incremental load.

    ``lookback`` re-reads this interval before the watermark, to pick up late-committed rows.
    ``settle`` defers changes more recent than this to the next load, so that open transactions can finish.
    ``span`` limits a load to changes within this interval of the oldest pending change.
    ``recheck`` re-reads the source keys after the extract, for sources with concurrent writes.
    ``retries`` is the policy for retrying the extract after a lost connection or a failed recheck.
    """

    lookback: timedelta = timedelta(0)
    settle: timedelta = timedelta(0)
    span: timedelta | None = None
    recheck: bool = False
    retries: RetryPolicy = NO_RETRIES

    def __post_init__(self) -> None:
        if min(self.lookback, self.settle) < timedelta(0):
            raise ValueError("lookback and settle must not be negative")
        if self.span is not None and (self.span <= timedelta(0) or self.lookback):
            raise ValueError(
                "span must be positive, and cannot be combined with a lookback"
            )


DEFAULT_LOAD_OPTIONS = LoadOptions()
LIVE_LOAD_OPTIONS = LoadOptions(recheck=True, retries=RetryPolicy(attempts=5))


@dataclass(frozen=True)
class LoadResult:
    """Result of a single table load. ``batch`` is None if there was nothing to load."""

    spec: TableSpec
    previous_watermark: datetime
    watermark: datetime
    rows: int = 0
    batch: Batch | None = None
    attempts: int = 1

    def __str__(self) -> str:
        return f"{self.spec}: loaded {self.rows} rows, watermark {self.watermark.isoformat()}"


def resolve_source(source: Source) -> DataFrame:
    """Return the current contents of a source as a DataFrame."""
    return source if isinstance(source, DataFrame) else source()


def resolve_sources(sources: Mapping[TableSpec, Source]) -> dict[TableSpec, DataFrame]:
    """Return the current contents of each source as a DataFrame."""
    return {spec: resolve_source(source) for spec, source in sources.items()}


def ingest_table(
    warehouse: Warehouse,
    spec: TableSpec,
    source: Source,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadResult:
    """Load the delta of one table and commit its watermark. An empty delta writes nothing."""
    load, attempts = options.retries.run(
        f"load {spec}", partial(land_delta, warehouse, spec, source, options)
    )
    commit_load(warehouse, load)
    return replace(load, attempts=attempts)


def ingest_tables(
    warehouse: Warehouse,
    sources: Mapping[TableSpec, Source],
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> list[LoadResult]:
    """Load several tables in parallel. Each commits independently, so one failure does not roll back the others."""
    loads = run_in_parallel(
        warehouse.spark,
        lambda spec: ingest_table(warehouse, spec, sources[spec], options),
        sources,
    )
    return list(loads.values())


def catch_up(
    warehouse: Warehouse, spec: TableSpec, source: Source, options: LoadOptions
) -> Iterator[LoadResult]:
    """Backfill one ``span`` at a time until nothing is pending, committing after each.

    A failure then requires reloading only one span rather than the whole history.
    """
    if options.span is None:
        raise ValueError("Catching up needs a span")
    while (load := ingest_table(warehouse, spec, source, options)).batch:
        yield load


def land_delta(
    warehouse: Warehouse,
    spec: TableSpec,
    source: Source,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadResult:
    """Archive the delta and append it to raw. The watermark is committed separately by :func:`commit_load`."""
    table = source if isinstance(source, DatabaseTable) else resolve_source(source)
    watermark = read_watermark(warehouse, spec)
    bounds = _get_delta_bounds(table, spec, watermark, options)
    if bounds is None:
        return LoadResult(spec, watermark, watermark)
    reread_source = (
        partial(_changes, source, spec, *bounds) if options.recheck else None
    )
    batch = Batch(next_ingest_time(warehouse, spec))
    return land_batch(
        warehouse, spec, _changes(table, spec, *bounds), batch, watermark, reread_source
    )


def land_batch(
    warehouse: Warehouse,
    spec: TableSpec,
    source_df: DataFrame,
    batch: Batch,
    watermark: datetime,
    reread_source: Callable[[], DataFrame] | None = None,
) -> LoadResult:
    """Archive ``source_df``, which must not be empty, and append the archived rows to raw.

    If ``reread_source`` returns a version that was not archived, the batch is rolled back before it reaches raw.
    """
    with warehouse.archive(spec).writing_batch(source_df, batch) as archived_df:
        row_count, max_micros = archived_df.agg(
            F.count("*"), F.unix_micros(F.max(spec.cursor))
        ).first()
        has_missed_rows = (
            reread_source
            and not reread_source()
            .join(archived_df, [spec.key, spec.cursor], "left_anti")
            .isEmpty()
        )
        if has_missed_rows or not row_count:
            raise IncompleteExtractError(
                f"{spec} changed behind the watermark while it was being read"
            )
    warehouse.raw(spec).append(archived_df)
    return LoadResult(
        spec, watermark, max(watermark, from_micros(max_micros)), row_count, batch
    )


def commit_load(warehouse: Warehouse, load: LoadResult) -> None:
    """Commit the watermark of a batch that has been written to both the archive and raw."""
    if load.batch:
        commit_watermark(warehouse, load.spec, load.watermark, load.batch, load.rows)
    log.info("%s", load)


def _changes(
    source: Source, spec: TableSpec, after: datetime, until: datetime
) -> DataFrame:
    if isinstance(source, DatabaseTable):
        return source.changes(after, until)
    cursor = F.col(spec.cursor).cast("timestamp")
    return resolve_source(source).filter((cursor > after) & (cursor <= until))


def _get_delta_bounds(
    source: DataFrame | DatabaseTable,
    spec: TableSpec,
    watermark: datetime,
    options: LoadOptions,
) -> tuple[datetime, datetime] | None:
    """Return the cursor range ``(after, until]`` for this load, or None if no rows are pending.

    The upper bound is fixed before the extract starts, because parallel readers do not share a snapshot.
    Without it, a slow reader could see a change newer than one that a fast reader missed, and the
    watermark would permanently skip the missed row.
    """
    source_df = source.for_counting() if isinstance(source, DatabaseTable) else source
    cursor = F.col(spec.cursor).cast("timestamp")
    after = watermark - options.lookback
    is_pending = cursor > after
    if options.settle:
        is_pending &= cursor <= datetime.now(timezone.utc) - options.settle
    min_micros, max_micros = (
        source_df.filter(is_pending)
        .agg(F.unix_micros(F.min(cursor)), F.unix_micros(F.max(cursor)))
        .first()
    )
    if max_micros is None:
        return None
    until_micros = (
        min(max_micros, min_micros + to_micros(options.span) - 1)
        if options.span
        else max_micros
    )
    return after, from_micros(until_micros)
