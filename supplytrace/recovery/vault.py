"""Warehouse-wide backup and disaster recovery.

Marts are not backed up because the next nightly run rebuilds them from the raw tables.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from supplytrace.ingest.incremental import (
    DEFAULT_LOAD_OPTIONS,
    LoadResult,
    LoadOptions,
    Source,
    ingest_tables,
)
from supplytrace.operators.tables import union_with_table_name
from supplytrace.recovery.backups import BackupStore, RestoreCounts
from supplytrace.schema import HISTORY_TABLES, TableSpec
from supplytrace.session import run_in_parallel
from supplytrace.sources.table import StoredTable
from supplytrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecoveryResult:
    """Restored row counts per table, catch-up load results and total duration of a recovery."""

    tables: Mapping[str, RestoreCounts]
    loads: list[LoadResult]
    seconds: float

    def __str__(self) -> str:
        lines = [f"{name}: {counts}" for name, counts in self.tables.items()]
        return "\n".join(
            [*lines, *map(str, self.loads), f"The recovery took {self.seconds:.1f} s."]
        )


class BackupVault:
    """Backups of all raw history tables under ``root``, plus full copies of the two small log tables."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self.backups = {spec: BackupStore(spark, root, spec) for spec in HISTORY_TABLES}

    def take(self, warehouse: Warehouse, full: bool) -> None:
        """Take a full or incremental backup of every table.

        The logs are read first and written last, so a saved watermark is never ahead of the backed-up rows.
        """
        log_dfs = {name: table.read() for name, table in warehouse.logs().items()}
        take_backup = BackupStore.take_full if full else BackupStore.take_increment
        run_in_parallel(
            self._spark,
            lambda spec: take_backup(self.backups[spec], warehouse.raw(spec).read()),
            HISTORY_TABLES,
        )
        for name, df in log_dfs.items():
            self._copy_of(name).publish(df)

    def catalog(self) -> DataFrame:
        """Return the union of every table's :meth:`BackupStore.catalog`, with a ``table_name`` column."""
        return union_with_table_name(
            {spec: store.catalog() for spec, store in self.backups.items()}
        )

    def recover(
        self,
        warehouse: Warehouse,
        archive_warehouse: Warehouse,
        sources: Mapping[TableSpec, Source],
        options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    ) -> RecoveryResult:
        """Restore all tables, replay newer batches from ``archive_warehouse``, then catch up from the sources.

        Nothing is written unless all backups and the archive exist. Each table is fully replaced, raw
        tables before logs, so an interrupted recovery is safe to rerun.
        """
        start_time = time.monotonic()
        log_dfs = {name: self._copy_of(name).read() for name in warehouse.logs()}
        for spec, store in self.backups.items():
            store.read(archive_warehouse.archive(spec))

        def restore_table(spec: TableSpec) -> RestoreCounts:
            return self.backups[spec].restore(
                warehouse, archive_warehouse.archive(spec)
            )

        restore_counts = {
            spec.raw_name: counts
            for spec, counts in run_in_parallel(
                self._spark, restore_table, HISTORY_TABLES
            ).items()
        }
        restore_counts |= {
            name: RestoreCounts(warehouse.logs()[name].publish(df))
            for name, df in log_dfs.items()
        }
        result = RecoveryResult(
            restore_counts,
            ingest_tables(warehouse, sources, options),
            time.monotonic() - start_time,
        )
        log.info("%s", result)
        return result

    def _copy_of(self, name: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._root}/{name}")
