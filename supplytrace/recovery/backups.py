"""Full and incremental backups of a raw history. Restores are faster than a replay and can target one month."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import from_micros, period, utc
from supplytrace.ingest.watermarks import rewind_watermark
from supplytrace.operators.tables import union_with_table_name, surplus_rows, union_all
from supplytrace.recovery.audits import describe_months
from supplytrace.schema import STAGES, Stage, TableSpec
from supplytrace.scratch import materialized, new_scratch_path
from supplytrace.session import run_in_parallel, create_small_df
from supplytrace.sources.archive import Archive
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.files import Commit, CommitLog
from supplytrace.sources.table import RAW_MONTH, StoredTable, get_raw_layout
from supplytrace.sources.warehouse import Warehouse


class RestoreCounts(NamedTuple):
    """Restored row counts by origin."""

    from_full: int = 0
    from_increment: int = 0
    from_archive: int = 0

    def __str__(self) -> str:
        return f"restored {self.from_full + self.from_increment} rows, replayed {self.from_archive}"


class BackupStore:
    """Backups of one raw table under ``root``, stored as chains of a full backup and its incremental backups.

    Raw is append-only, so an incremental backup contains the rows ingested since the previous backup.
    Take backups between loads, when no batch is partially written, and take a full backup after a replay.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self._spark = spark
        self._spec = spec
        self._layout = get_raw_layout(spec)
        self._taken = CommitLog(spark, f"{root}/{spec.raw_name}")

    def take_full(self, raw_df: DataFrame) -> None:
        """Start a new backup chain with a full backup."""
        self._take(raw_df, full=True)

    def take_increment(self, raw_df: DataFrame) -> None:
        """Back up the rows ingested after the latest ingestion time in the current chain."""
        recovery_point = self.reach()
        self._take(
            (
                raw_df.filter(F.col("_ingested_at") > recovery_point)
                if recovery_point
                else raw_df
            ),
            full=False,
        )

    def reach(self) -> datetime | None:
        """Return the latest ingestion time in the backup chain, or None if the chain has no rows."""
        recovery_points = [backup.note["newest"] for backup in self._chain()]
        return max(
            (from_micros(micros) for micros in recovery_points if micros is not None),
            default=None,
        )

    def catalog(self) -> DataFrame:
        """List all backups with ``taken_at``, ``kind``, ``base_at`` (time of the base full backup) and ``folder``."""
        entries, base_at = [], None
        for backup in reversed(list(self._taken.newest_first())):
            taken_at = datetime.fromisoformat(backup.note["taken_at"])
            is_full = backup.note["full"]
            base_at = taken_at if is_full else base_at
            entries.append(
                (taken_at, "full" if is_full else "incremental", base_at, backup.path)
            )
        return create_small_df(
            self._spark,
            entries,
            "taken_at timestamp, kind string, base_at timestamp, folder string",
        )

    def read(self, archive: Archive | None = None) -> DataFrame:
        """Read the backup chain and any later rows in ``archive``. ``origin`` names a ``RestoreCounts`` field."""
        parts = [
            (self._read(backup.path), "full" if backup.note["full"] else "increment")
            for backup in self._chain()
        ]
        if archive:
            parts.append(
                (self._layout.with_month(archive.read_after(self.reach())), "archive")
            )
        return union_all(
            df.withColumn("origin", F.lit(f"from_{origin}")) for df, origin in parts
        )

    def restore(
        self, warehouse: Warehouse, archive: Archive | None = None
    ) -> RestoreCounts:
        """Overwrite the warehouse's raw table with the result of :meth:`read`, without shuffling rows.

        The watermark is first rewound to its value at backup time, so the next load fetches all later
        changes even if the archive has gaps or is omitted.
        """
        restored_df = self.read(archive)
        rewind_watermark(warehouse, self._spec, after=self.reach())
        warehouse.raw(self._spec).publish(restored_df.drop("origin"))
        return _count_by_origin(restored_df)

    def restore_month(
        self, target: StoredTable, month: int, archive: Archive | None = None
    ) -> RestoreCounts:
        """Atomically append the rows missing from ``target`` for one month (e.g. 202603), leaving others unchanged."""
        in_month = F.col(RAW_MONTH) == month
        columns = self._spec.raw_schema.names
        backup_df, existing_df = (
            df.filter(in_month).select(*columns)
            for df in (self.read(archive), target.scan())
        )
        full_cutoff_micros = self._chain()[-1].note["newest"]
        origin = (
            F.when(F.unix_micros("_ingested_at") <= full_cutoff_micros, "from_full")
            .when(F.col("_ingested_at") <= self.reach(), "from_increment")
            .otherwise("from_archive")
        )
        with materialized(surplus_rows(backup_df, existing_df)) as missing_df:
            counts = _count_by_origin(missing_df.withColumn("origin", origin))
            if sum(counts):
                target.append_month(missing_df, month, expected=sum(counts))
        return counts

    def _chain(self) -> list[Commit]:
        """Return the latest full backup and its incremental backups, newest first."""
        chain = []
        for backup in self._taken.newest_first():
            chain.append(backup)
            if backup.note["full"]:
                return chain
        raise FileNotFoundError(f"There is no full backup of {self._spec}")

    def _take(self, df: DataFrame, full: bool) -> None:
        with self._taken.writing() as backup:
            self._layout.write(df, backup.path)
            (max_ingested_micros,) = (
                self._read(backup.path)
                .agg(F.unix_micros(F.max("_ingested_at")))
                .first()
            )
            backup.note.update(
                full=full,
                newest=max_ingested_micros,
                taken_at=datetime.now(timezone.utc).isoformat(),
            )

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.schema(
            self._layout.stored_schema(self._spec.raw_schema)
        ).parquet(path)


def _count_by_origin(df: DataFrame) -> RestoreCounts:
    return RestoreCounts(**dict(df.groupBy("origin").count().collect()))


def raw_backup_and_restore(
    spark: SparkSession, data_dir: str, full_at: datetime = utc(2026, 3, 22)
) -> DataFrame:
    """Back up raw in full as of ``full_at`` and incrementally after that, restore both, and count rows by month."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backup_root = new_scratch_path(spark, "backups")

    def back_up_and_restore(stage: Stage) -> DataFrame:
        backups = BackupStore(spark, backup_root, stage)
        raw_df = dataset.raw(stage)
        backups.take_full(raw_df.filter(F.col("_ingested_at") < full_at))
        backups.take_increment(raw_df)
        backups.restore(warehouse)
        return backups.read()

    in_full_backup = F.col("origin") == "from_full"
    backup_counts_df = (
        union_with_table_name(run_in_parallel(spark, back_up_and_restore, STAGES))
        .groupBy("table_name", period())
        .agg(
            F.count_if(in_full_backup).alias("full_rows"),
            F.count_if(~in_full_backup).alias("incremental_rows"),
        )
    )
    restored_totals_df = describe_months(union_with_table_name(warehouse.raws())).toDF(
        "table_name", "periodo", "restored_rows", "restored_ids", "restored_cantidad"
    )
    return backup_counts_df.join(
        restored_totals_df, ["table_name", "periodo"], "full"
    ).fillna(0)
