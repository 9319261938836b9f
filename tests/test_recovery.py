"""Round-trip tests for raw table history: archive replay, backup and restore, and compaction."""

from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from supplytrace.functions.dates import is_on_day
from supplytrace.recovery.audits import audit_archive
from supplytrace.recovery.backups import BackupStore
from supplytrace.recovery.compaction import compact, describe_partitions
from supplytrace.recovery.drills import run_replay_drill, run_restore_drill
from supplytrace.recovery.replay import replay_archive, replay_day
from supplytrace.schema import DELIVERIES
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import RAW_MONTH
from supplytrace.sources.warehouse import Warehouse
from tests.building import day, make_df, hour
from tests.comparing import (
    assert_files_sorted,
    assert_same_rows,
    list_parquet_files,
    collect_rows,
    read_input_records,
)


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return Dataset(spark, awkward_dir).raw(DELIVERIES)


@pytest.fixture(scope="module")
def archived(spark, raw, tmp_path_factory):
    """Return a warehouse with ``raw`` written to both its archive and its raw table."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("archived"))
    warehouse.raw(DELIVERIES).append(warehouse.archive(DELIVERIES).write_batches(raw))
    return warehouse


@pytest.fixture(scope="module")
def backups(spark, raw, tmp_path_factory):
    """Create a superseded backup chain, then a full backup with three incremental backups (the first empty)."""
    store = BackupStore(spark, str(tmp_path_factory.mktemp("vault")), DELIVERIES)
    steps = [
        (store.take_full, -9),
        (store.take_full, 0),
        *[(store.take_increment, cutoff) for cutoff in (0, 3, 10**6)],
    ]
    for take_backup, cutoff in steps:
        take_backup(raw.filter(col("_ingested_at") < hour(cutoff)))
    return store


def test_archive_replay_is_idempotent(raw, archived, warehouse):
    for _ in range(2):
        replay_archive(archived.archive(DELIVERIES), warehouse.raw(DELIVERIES))
    assert_same_rows(collect_rows(warehouse.raw(DELIVERIES).read()), collect_rows(raw))


def test_replay_from_missing_archive_raises_and_preserves_raw_table(
    raw, archived, warehouse
):
    with pytest.raises(ValueError, match="lacks rows"):
        replay_archive(warehouse.archive(DELIVERIES), archived.raw(DELIVERIES))
    assert archived.raw(DELIVERIES).read().count() == raw.count()


def test_replay_day_backfills_only_missing_rows_for_that_day(raw, archived, warehouse):
    day_df = raw.filter(is_on_day("_ingested_at", day(0)))
    target = warehouse.raw(DELIVERIES)
    target.append(day_df.filter("id > 50").distinct())
    for _ in range(2):
        replay_day(archived.archive(DELIVERIES), target, day(0))
    assert_same_rows(collect_rows(target.read()), collect_rows(day_df))


def test_archive_reads_single_file_batches_with_int32_ids(spark, warehouse):
    df = make_df(spark, DELIVERIES.raw_schema, [{"_batch_id": "007"}])
    month_dir = Path(warehouse.archive(DELIVERIES).path, "2026", "01")
    month_dir.mkdir(parents=True)
    pq.write_table(
        df.withColumn("id", col("id").cast("int")).toArrow(),
        month_dir / "2026-01-01_007.parquet.zst",
    )
    assert collect_rows(warehouse.archive(DELIVERIES).read()) == collect_rows(df)
    assert collect_rows(warehouse.archive(DELIVERIES).read(day(0))) == collect_rows(df)


def test_archive_audit_reports_status_per_batch(spark, warehouse):
    def make_batches_df(*batch_ids):
        return make_df(
            spark,
            DELIVERIES.raw_schema,
            [{"_batch_id": batch_id} for batch_id in batch_ids],
        )

    archive = warehouse.archive(DELIVERIES)
    archive.write_batches(make_batches_df("01", "01", "1", "../lost"))
    assert sorted(
        collect_rows(audit_archive(archive, make_batches_df("01", "01", "1", "1", "")))
    ) == [
        ("", 0, 0, 1, "not_archived"),
        ("../lost", 1, 1, 0, "not_in_raw"),
        ("01", 1, 2, 2, "ok"),
        ("1", 1, 1, 2, "count_differs"),
    ]


def test_restore_recovers_each_row_exactly_once(raw, backups, warehouse):
    target = warehouse.raw(DELIVERIES)
    assert sum(backups.restore(warehouse)) == raw.count()
    assert_same_rows(collect_rows(target.read()), collect_rows(raw))
    assert_files_sorted(target.location(), "id", "_ingested_at")


def test_restore_month_leaves_other_partitions_unchanged(raw, backups, warehouse):
    target = warehouse.raw(DELIVERIES)
    target.append(raw.filter("fecha < '2025-01-01'"))
    for _ in range(2):
        backups.restore_month(target, 202512)
    expected_df = raw.filter("fecha < '2025-01-01' OR last_day(fecha) = '2025-12-31'")
    assert_same_rows(collect_rows(target.read()), collect_rows(expected_df))


def test_incremental_backup_requires_full_backup(spark, raw, tmp_path):
    with pytest.raises(FileNotFoundError):
        BackupStore(spark, str(tmp_path), DELIVERIES).take_increment(raw)


def test_recovery_drills_pass_when_consistent_and_count_mismatches_otherwise(
    spark, archived, backups, warehouse
):
    for result in (
        run_restore_drill(archived, DELIVERIES, backups, 202601),
        run_replay_drill(archived, DELIVERIES, day(0)),
    ):
        assert result.passed and result.recovered_rows > 0
    warehouse.raw(DELIVERIES).append(make_df(spark, DELIVERIES.raw_schema, [{}, {}]))
    assert "2 rows differ from raw" in str(
        run_replay_drill(warehouse, DELIVERIES, day(0))
    )


def test_compaction_preserves_all_rows_in_sorted_files_of_bounded_size(
    spark, data_dir, tmp_path
):
    dataset = Dataset(spark, data_dir)
    table = Warehouse(spark, tmp_path, base=dataset, file_rows=300).raw(DELIVERIES)
    compact(table)
    assert_same_rows(collect_rows(table.read()), collect_rows(dataset.raw(DELIVERIES)))

    rows_by_month = defaultdict(list)
    expected_stats = []
    for row in read_input_records(data_dir, DELIVERIES.raw_name):
        rows_by_month[row["fecha"].year * 100 + row["fecha"].month].append(row)
    for month, rows in rows_by_month.items():
        partition_dir, ids = f"{table.location()}/{RAW_MONTH}={month}", {
            row["id"] for row in rows
        }
        assert_files_sorted(partition_dir, "id", "_ingested_at")
        assert all(
            pq.read_metadata(path).num_rows <= 300
            for path in list_parquet_files(partition_dir)
        )
        quantity = float(sum(Decimal(str(row["cantidad"])) for row in rows))
        batch_count = len({row["_batch_id"] for row in rows})
        file_count = len(list_parquet_files(partition_dir))
        expected_stats.append(
            (
                month,
                len(rows),
                len(ids),
                batch_count,
                min(ids),
                max(ids),
                quantity,
                file_count,
            )
        )
    assert_same_rows(collect_rows(describe_partitions(table)), expected_stats)
