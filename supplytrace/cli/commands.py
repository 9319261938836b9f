"""CLI command handlers. Each docstring is the command's help text; a handler returns False if a check fails."""

from __future__ import annotations

import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from supplytrace.cli.options import resolve_job_arguments
from supplytrace.functions.privacy import PrivacyConfig
from supplytrace.ingest.backfill import load_export
from supplytrace.ingest.incremental import (
    LoadOptions,
    Source,
    catch_up,
    resolve_source,
    resolve_sources,
)
from supplytrace.ingest.repair import repair_table
from supplytrace.ingest.retries import RetryPolicy
from supplytrace.ingest.snapshots import append_changes, load_snapshots
from supplytrace.ingest.watermarks import rewind
from supplytrace.marts.publishing import Marts
from supplytrace.marts.refresh import refresh_from_raw
from supplytrace.plans.nightly import run_nightly
from supplytrace.plans.verification import find_warehouse_issues
from supplytrace.quality.monitoring import freshness
from supplytrace.recovery.backups import BackupStore
from supplytrace.recovery.compaction import compact
from supplytrace.recovery.drills import run_replay_drill, run_restore_drill
from supplytrace.recovery.offsite import OffsiteCopy
from supplytrace.recovery.replay import replay_archive, replay_day
from supplytrace.recovery.retention import plan_retention
from supplytrace.recovery.vault import BackupVault
from supplytrace.schema import (
    DELIVERIES,
    HISTORY_TABLES,
    STAGES,
    STOCK,
    Stage,
    TableSpec,
)
from supplytrace.sources.database import DatabaseTable, SourceDatabase
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.warehouse import Warehouse
from supplytrace.streaming.gaps import StreamingGapMart

Command = Callable[[SparkSession, Namespace], bool | None]


def nightly(spark: SparkSession, options: Namespace) -> bool:
    """Count source rows, run incremental loads, validate the raw layer, and rebuild the marts."""
    privacy = PrivacyConfig.from_settings(
        os.environ.get("PSEUDONYMIZE"), os.environ.get("PSEUDONYM_PEPPER")
    )
    warehouse = Warehouse(spark, options.warehouse)
    database = _build_source_database(options)
    load_options = _build_load_options(options, lookback=options.lookback)
    count_sources = (
        {stage: partial(database.read_for_counting, spark, stage) for stage in STAGES}
        if database
        else None
    )
    report = run_nightly(
        warehouse,
        _build_sources(spark, options, STAGES),
        privacy,
        load_options,
        count_sources,
        options.gate,
    )
    if report.succeeded and options.database:
        Marts(warehouse).offer_to_sql(options.database)
    print(report)
    return report.succeeded


def catch_up_tables(spark: SparkSession, options: Namespace) -> None:
    """Load a long history in time windows, committing each window separately."""
    warehouse = Warehouse(spark, options.warehouse)
    for stage, source in _build_sources(
        spark, options, _select_tables(options)
    ).items():
        for load_result in catch_up(
            warehouse, stage, source, _build_load_options(options, span=options.span)
        ):
            print(load_result)


def rewind_tables(spark: SparkSession, options: Namespace) -> None:
    """Reset watermarks to an earlier timestamp so the next load re-reads all changes since then."""
    for stage in _select_tables(options):
        rewind(Warehouse(spark, options.warehouse), stage, options.to)


def repair(spark: SparkSession, options: Namespace) -> None:
    """Reload rows behind the watermark that are missing or incorrect in the raw layer."""
    warehouse = Warehouse(spark, options.warehouse)
    for stage, source in _build_sources(
        spark, options, _select_tables(options)
    ).items():
        print(repair_table(warehouse, stage, resolve_source(source)))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill historical deliveries from a text export and quarantine invalid rows."""
    dataset = Dataset(spark, options.data)
    loaded_count, quarantined_count = load_export(
        Warehouse(spark, options.warehouse), dataset.export(), dataset.catalog()
    )
    print(f"{DELIVERIES}: loaded {loaded_count} rows, quarantined {quarantined_count}")


def capture(spark: SparkSession, options: Namespace) -> None:
    """Store the stock table's changes since the last capture, or a full snapshot."""
    warehouse = Warehouse(spark, options.warehouse)
    database = _build_source_database(options)
    snapshots_df = (
        database.capture(spark, STOCK)
        if database
        else Dataset(spark, options.source).source(STOCK)
    )
    if options.full:
        load_snapshots(warehouse, STOCK, snapshots_df)
    else:
        append_changes(warehouse, STOCK, snapshots_df)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Incrementally refresh the stored item-month totals from new raw rows."""
    print(
        "The totals were refreshed."
        if refresh_from_raw(Warehouse(spark, options.warehouse))
        else "Nothing is new."
    )


def follow(spark: SparkSession, options: Namespace) -> None:
    """Stream new archive batches into a live gap mart."""
    warehouse = Warehouse(spark, options.warehouse)
    streams = {stage: warehouse.archive(stage).stream() for stage in STAGES}
    StreamingGapMart(spark, options.into).start(
        streams, options.every
    ).awaitTermination()


def verify(spark: SparkSession, options: Namespace) -> bool:
    """Check that no table is empty, raw data is archived, the marts reconcile, and no unsafe leftover build remains."""
    issues = find_warehouse_issues(
        Warehouse(spark, options.warehouse),
        {table: int(row_count) for table, row_count in options.expect},
    )
    print("\n".join(issues) or "The warehouse is in order.")
    return not issues


def check_freshness(spark: SparkSession, options: Namespace) -> bool:
    """Report each table's ingestion lag and fail if a nightly load is overdue."""
    sources = resolve_sources(_build_sources(spark, options, STAGES))
    statuses = freshness(
        sources,
        Warehouse(spark, options.warehouse).state.read(),
        datetime.now(timezone.utc),
    ).collect()
    for status in statuses:
        print(
            f"{status.table_name}: {status.pending_rows} rows pending, {'overdue' if status.stale else 'on time'}"
        )
    return not any(status.stale for status in statuses)


def query_marts(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against the three marts."""
    Marts(Warehouse(spark, options.warehouse)).offer_to_sql()
    _write_or_show(spark.sql(options.query), options)


def run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a report, analysis or simulation job on a directory of tables."""
    _write_or_show(
        options.job(spark, options.data, **resolve_job_arguments(options.job, options)),
        options,
    )


def compact_tables(spark: SparkSession, options: Namespace) -> None:
    """Compact raw history tables into sorted files of bounded size."""
    for spec in _select_tables(options, HISTORY_TABLES):
        row_count = compact(Warehouse(spark, options.warehouse).raw(spec))
        print(f"{spec}: compacted {row_count} rows")


def replay(spark: SparkSession, options: Namespace) -> None:
    """Rebuild raw history tables from the archive, or replay the missing rows for one ingestion date."""
    warehouse = Warehouse(spark, options.warehouse)
    target = Warehouse(spark, options.into)
    for spec in _select_tables(options, HISTORY_TABLES):
        if options.day:
            replay_day(warehouse.archive(spec), target.raw(spec), options.day)
        else:
            row_count = replay_archive(warehouse.archive(spec), target.raw(spec))
            print(f"{spec}: replayed {row_count} rows")


def back_up(spark: SparkSession, options: Namespace) -> None:
    """Take a full or incremental backup of all history tables and logs."""
    BackupVault(spark, options.vault).take(
        Warehouse(spark, options.warehouse), options.full
    )


def list_backups(spark: SparkSession, options: Namespace) -> bool:
    """List backups with their retention status and fail if a backup is overdue. Nothing is deleted."""
    retention_df = plan_retention(
        BackupVault(spark, options.vault).catalog(),
        datetime.now(timezone.utc),
        chained=True,
    )
    overdue = dict.fromkeys(map(str, HISTORY_TABLES), True)
    for backup in retention_df.orderBy("table_name", "taken_at").toLocalIterator():
        print(backup.status, backup.kind, backup.folder)
        overdue[backup.table_name] = backup.next_overdue
    for table in filter(overdue.get, overdue):
        print(f"{table}: a backup is overdue")
    return not any(overdue.values())


def restore(spark: SparkSession, options: Namespace) -> None:
    """Overwrite history tables from backups and later archived rows, or restore the missing rows for one month."""
    warehouse = Warehouse(spark, options.warehouse)
    for spec in _select_tables(options, HISTORY_TABLES):
        backup_store = BackupStore(spark, options.vault, spec)
        archive = warehouse.archive(spec) if options.archive else None
        if options.month:
            print(
                f"{spec}: {backup_store.restore_month(warehouse.raw(spec), options.month, archive)}"
            )
        else:
            print(f"{spec}: {backup_store.restore(warehouse, archive)}")


def recover(spark: SparkSession, options: Namespace) -> None:
    """Recover a lost warehouse from its backups, archive and source tables."""
    warehouse = Warehouse(spark, options.warehouse)
    archive_warehouse = Warehouse(spark, options.archive_of or options.warehouse)
    sources = _build_sources(spark, options, STAGES)
    print(
        BackupVault(spark, options.vault).recover(
            warehouse, archive_warehouse, sources, _build_load_options(options)
        )
    )


def sync_offsite(spark: SparkSession, options: Namespace) -> None:
    """Sync new, changed and corrupted batches to the encrypted off-site archive, or restore from that copy."""
    warehouse = Warehouse(spark, options.warehouse)
    passphrase = os.environ.get("OFFSITE_PASSPHRASE", "")
    copies = {
        spec: OffsiteCopy(spark, options.site, spec, passphrase)
        for spec in _select_tables(options, HISTORY_TABLES)
    }
    for spec, copy in copies.items():
        if options.fetch:
            print(
                f"{spec}: fetched {warehouse.archive(spec).write_batches(copy.read()).count()} rows"
            )
        else:
            action_counts = (
                copy.sync(warehouse.archive(spec)).groupBy("action").count().collect()
            )
            print(
                f"{spec}: {', '.join(f'{batch_count} {action}' for action, batch_count in sorted(action_counts)) or 'no batches'}"
            )


def drill(spark: SparkSession, options: Namespace) -> bool:
    """Time a one-month restore and a one-day replay into scratch tables, and compare both with the raw layer."""
    warehouse = Warehouse(spark, options.warehouse)
    results = []
    for stage in _select_tables(options):
        results.append(
            run_restore_drill(
                warehouse,
                stage,
                BackupStore(spark, options.vault, stage),
                options.month,
            )
        )
        results.append(run_replay_drill(warehouse, stage, options.day))
    print(*results, sep="\n")
    return all(result.passed for result in results)


def leftovers(spark: SparkSession, options: Namespace) -> None:
    """List orphaned directories from earlier runs. Nothing is deleted."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in (
        *map(warehouse.raw, HISTORY_TABLES),
        *Marts(warehouse).tables.values(),
    ):
        for path in table.leftovers():
            print(path)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=40)


def _select_tables(
    options: Namespace, tables: Sequence[TableSpec] = STAGES
) -> list[TableSpec]:
    return [spec for spec in tables if not options.table or spec.name in options.table]


def _build_load_options(options: Namespace, **window_kwargs: timedelta) -> LoadOptions:
    return LoadOptions(
        settle=options.settle,
        recheck=options.recheck,
        retries=RetryPolicy(options.attempts),
        **window_kwargs,
    )


def _build_source_database(options: Namespace) -> SourceDatabase | None:
    if not options.source.startswith("jdbc:"):
        return None
    credentials = {
        "user": os.environ.get("SOURCE_USER"),
        "password": os.environ.get("SOURCE_PASSWORD"),
    }
    properties = {name: value for name, value in credentials.items() if value}
    return SourceDatabase(
        options.source, properties, options.readers, options.fetch_rows
    )


def _build_sources(
    spark: SparkSession, options: Namespace, stages: Sequence[Stage]
) -> dict[Stage, Source]:
    database = _build_source_database(options)
    if database:
        return {stage: DatabaseTable(spark, database, stage) for stage in stages}
    read_source = Dataset(spark, options.source).source
    return {stage: partial(read_source, stage) for stage in stages}
