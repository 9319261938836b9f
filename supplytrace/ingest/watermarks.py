"""Read, commit and rewind watermarks. A watermark is the change time up to which a table has been loaded."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, functions as F

from supplytrace.functions.dates import EPOCH, MICROSECOND, from_micros
from supplytrace.operators.tables import conform_to_schema
from supplytrace.schema import STATE_SCHEMA, TableSpec
from supplytrace.session import create_small_df
from supplytrace.sources.archive import Batch
from supplytrace.sources.warehouse import Warehouse


def get_latest_state(
    state_df: DataFrame, specs: Iterable[TableSpec]
) -> dict[TableSpec, tuple[datetime, datetime]]:
    """Return the watermark and last ingest time of each table in ``specs`` that has been loaded at least once.

    Uses the latest state log entry rather than the maximum watermark, which :func:`rewind` relies on.
    """
    specs_by_name = {spec.name: spec for spec in specs}
    latest_df = (
        state_df.filter(F.col("table_name").isin(*specs_by_name))
        .groupBy("table_name")
        .agg(
            F.unix_micros(F.max_by("watermark", "last_ingested_at")),
            F.unix_micros(F.max("last_ingested_at")),
        )
    )
    return {
        specs_by_name[name]: (from_micros(watermark), from_micros(ingested_at))
        for name, watermark, ingested_at in latest_df.collect()
    }


def get_watermarks(
    state_df: DataFrame, specs: Iterable[TableSpec]
) -> dict[TableSpec, datetime]:
    """Return the watermark of each table, defaulting to the Unix epoch if it was never loaded."""
    defaults = dict.fromkeys(specs, EPOCH)
    return defaults | {
        spec: watermark
        for spec, (watermark, _) in get_latest_state(state_df, defaults).items()
    }


def read_watermark(warehouse: Warehouse, spec: TableSpec) -> datetime:
    """Return the watermark of one table, reading only the state log."""
    return get_watermarks(warehouse.state.read(), [spec])[spec]


def next_ingest_time(warehouse: Warehouse, spec: TableSpec) -> datetime:
    """Return the ingest time for a new batch. Call this only when there is data to write.

    The ingest time orders row versions and state log entries, so it must be later than all stored ones
    even if the local clock is behind. File statistics let this check run without a scan.
    """
    now = datetime.now(timezone.utc)
    state_times_df = (
        warehouse.state.read()
        .filter(F.col("table_name") == spec.name)
        .select("last_ingested_at")
    )
    ingest_times_df = (
        warehouse.raw(spec).read().select("_ingested_at").union(state_times_df)
    )
    future_times_df = ingest_times_df.filter(F.col("_ingested_at") >= now).select(
        F.unix_micros("_ingested_at").alias("at")
    )
    latest_row = future_times_df.orderBy(F.desc("at")).first()
    return from_micros(latest_row.at) + MICROSECOND if latest_row else now


def commit_watermark(
    warehouse: Warehouse, spec: TableSpec, watermark: datetime, batch: Batch, rows: int
) -> None:
    """Append one row to the state log."""
    entry = (spec.name, watermark, batch.id, batch.ingested_at, rows)
    warehouse.state.append(create_small_df(warehouse.spark, [entry], STATE_SCHEMA))


def rewind(warehouse: Warehouse, spec: TableSpec, target_watermark: datetime) -> None:
    """Move a table's watermark back, so that the next load re-reads everything after ``target_watermark``."""
    watermark = read_watermark(warehouse, spec)
    if target_watermark > watermark:
        raise ValueError(
            f"{spec} is loaded up to {watermark.isoformat()}; a later watermark would skip rows"
        )
    commit_watermark(
        warehouse,
        spec,
        target_watermark,
        Batch(next_ingest_time(warehouse, spec), id=""),
        rows=0,
    )


def rewind_watermark(
    warehouse: Warehouse, spec: TableSpec, after: datetime | None
) -> None:
    """Rewind a table to its watermark as of the ingest time ``after``, or to the epoch if ``after`` is None."""
    state_df = warehouse.state.read()
    target_watermark = get_watermarks(
        state_df.filter(F.col("last_ingested_at") <= after), [spec]
    )[spec]
    if target_watermark < get_watermarks(state_df, [spec])[spec]:
        rewind(warehouse, spec, target_watermark)


def filter_sources_to_watermarks(
    sources: Mapping[TableSpec, DataFrame], watermarks: Mapping[TableSpec, datetime]
) -> dict[TableSpec, DataFrame]:
    """Return the source rows up to each watermark, which should already be in raw. Later rows belong to the next load.

    The watermark is a literal, so that the predicate is pushed down to the files or the database.
    """
    return {
        spec: df.filter(F.col(spec.cursor) <= watermarks[spec])
        for spec, df in sources.items()
    }


def pending_rows(
    source_df: DataFrame, spec: TableSpec, state_df: DataFrame
) -> DataFrame:
    """Return the source rows that the next load would ingest, cast to the raw column types. Nothing is written."""
    delta_df = source_df.filter(
        F.col(spec.cursor) > get_watermarks(state_df, [spec])[spec]
    )
    return conform_to_schema(delta_df, [spec.raw_schema[name] for name in spec.columns])
