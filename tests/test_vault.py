"""Tests for warehouse backup, recovery, backup retention and the encrypted off-site copy."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from supplytrace.functions.dates import MICROSECOND
from supplytrace.ingest.incremental import ingest_table
from supplytrace.ingest.row_counts import record_row_counts
from supplytrace.ingest.snapshots import append_changes, read_change_history
from supplytrace.ingest.watermarks import read_watermark
from supplytrace.operators.versions import latest_version
from supplytrace.recovery.backups import BackupStore, RestoreCounts
from supplytrace.recovery.offsite import OffsiteCopy
from supplytrace.recovery.retention import plan_retention
from supplytrace.recovery.vault import BackupVault
from supplytrace.schema import PURCHASES, STOCK
from supplytrace.session import create_small_df
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.warehouse import Warehouse
from tests.building import make_df, hour
from tests.comparing import assert_same_rows, list_parquet_files, collect_rows

# Dummy passphrase used only in tests.
PASSPHRASE = "made-up-passphrase"


def purchase(spark, quantity, at):
    return make_df(
        spark, PURCHASES.schema, [{"cantidad": quantity, "updated_at": hour(at)}]
    )


def get_current_quantities(warehouse):
    return collect_rows(latest_version(warehouse.raw(PURCHASES).read()), "cantidad")


def test_restore_resets_watermark_to_match_raw_table(spark, warehouse, tmp_path):
    backup_store = BackupStore(spark, str(tmp_path / "vault"), PURCHASES)
    ingest_table(warehouse, PURCHASES, purchase(spark, 20, at=0))
    backup_store.take_full(warehouse.raw(PURCHASES).read())
    ingest_table(warehouse, PURCHASES, purchase(spark, 1020, at=5))

    assert backup_store.restore(warehouse) == RestoreCounts(from_full=1)
    assert read_watermark(warehouse, PURCHASES) == hour(0)
    ingest_table(warehouse, PURCHASES, purchase(spark, 1020, at=5))
    assert get_current_quantities(warehouse) == [(1020,)]


@pytest.fixture(scope="module")
def lost(spark, tmp_path_factory):
    """Return a warehouse with two nightly loads and a vault holding a full backup taken between them."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("lost"))
    vault = BackupVault(spark, str(tmp_path_factory.mktemp("vault")))
    for night in (0, 1):
        record_row_counts(warehouse, {PURCHASES: purchase(spark, night, at=night)})
        ingest_table(warehouse, PURCHASES, purchase(spark, night, at=night))
        append_changes(
            warehouse,
            STOCK,
            make_df(
                spark, STOCK.schema, [{"captured_at": hour(night), "cantidad": night}]
            ),
        )
        if not night:
            vault.take(warehouse, full=True)
    return warehouse, vault


def test_recovery_restores_warehouse_with_logs_and_stock_history(
    spark, lost, warehouse
):
    original, vault = lost
    for _ in range(2):
        recovery = vault.recover(
            warehouse, original, {PURCHASES: purchase(spark, 2, at=2)}
        )
    assert (
        recovery.tables["raw_compras"]
        == recovery.tables["raw_existencias_changes"]
        == RestoreCounts(1, 0, 1)
    )
    assert [(load.previous_watermark, load.rows) for load in recovery.loads] == [
        (hour(0), 1)
    ]
    assert sorted(collect_rows(warehouse.raw(PURCHASES).read(), "cantidad")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert_same_rows(
        collect_rows(read_change_history(warehouse, STOCK)),
        collect_rows(read_change_history(original, STOCK)),
    )
    assert (warehouse.row_counts.read().count(), warehouse.state.read().count()) == (
        1,
        2,
    )


def test_recovery_with_missing_backup_or_archive_leaves_warehouse_unchanged(
    spark, lost, warehouse, tmp_path
):
    original, vault = lost
    for backup_vault, archive_source in (
        (BackupVault(spark, str(tmp_path / "mistyped")), original),
        (vault, warehouse),
    ):
        with pytest.raises(FileNotFoundError):
            backup_vault.recover(original, archive_source, {})
    assert get_current_quantities(original) == [(1,)] and read_watermark(
        original, PURCHASES
    ) == hour(1)


@pytest.mark.parametrize(
    ("chained", "second"), [(False, "expired"), (True, "kept_as_base")]
)
def test_retention_keeps_backup_dependencies_and_flags_overdue_backups(
    spark, chained, second
):
    times = [
        (hour(-99), hour(-99)),
        (hour(0), hour(0)),
        (hour(27), hour(0)),
        (hour(54) + MICROSECOND, hour(0)),
    ]
    catalog_df = create_small_df(
        spark, times, "taken_at timestamp, base_at timestamp"
    ).selectExpr("'t' AS table_name", "*")
    plan_df = plan_retention(
        catalog_df, hour(60), {"daily": ("day", 1)}, chained=chained
    ).orderBy("taken_at")
    expected = [
        ("expired", True),
        ("kept_as_base", False),
        (second, True),
        ("kept", False),
    ]
    assert collect_rows(plan_df, "status", "next_overdue") == expected


def test_offsite_copy_is_encrypted_and_round_trips(
    spark, awkward_dir, warehouse, tmp_path
):
    raw_df = Dataset(spark, awkward_dir).raw(PURCHASES)
    offsite_dir = tmp_path / "site"
    warehouse.archive(PURCHASES).write_batches(raw_df)
    OffsiteCopy(spark, str(offsite_dir), PURCHASES, PASSPHRASE).sync(
        warehouse.archive(PURCHASES)
    )

    assert_same_rows(
        collect_rows(
            OffsiteCopy(spark, str(offsite_dir), PURCHASES, PASSPHRASE).read()
        ),
        collect_rows(raw_df),
    )
    stored_bytes = b"".join(
        path.read_bytes() for path in offsite_dir.rglob("*") if path.is_file()
    )
    assert (
        b"insumo_codigo" not in stored_bytes and PASSPHRASE.encode() not in stored_bytes
    )
    for wrong_passphrase in ("", "another"):
        with pytest.raises(ValueError, match="passphrase"):
            OffsiteCopy(spark, str(offsite_dir), PURCHASES, wrong_passphrase)


def test_sync_uploads_only_new_appended_and_corrupted_batches(
    spark, warehouse, tmp_path
):
    archive = warehouse.archive(PURCHASES)
    offsite = OffsiteCopy(spark, str(tmp_path / "site"), PURCHASES, PASSPHRASE)

    def archive_batches(at, *batch_ids):
        records = [
            {"_batch_id": batch_id, "_ingested_at": hour(at)} for batch_id in batch_ids
        ]
        archive.write_batches(make_df(spark, PURCHASES.raw_schema, records))

    archive_batches(0, "damaged")
    offsite.sync(archive)
    # Deliberately corrupt the ciphertext while keeping the file valid Parquet.
    (file,) = list_parquet_files(tmp_path / "site")
    pq.write_table(pa.table({"sealed": [b"x" * 64]}), file)
    Path(file.parent, f".{file.name}.crc").write_bytes(b"")
    archive_batches(0, "kept", "grown")
    assert dict(collect_rows(offsite.sync(archive))) == {
        "damaged": "resent",
        "kept": "sent",
        "grown": "sent",
    }

    archive_batches(24, "grown")
    assert dict(collect_rows(offsite.sync(archive))) == {
        "damaged": "skipped",
        "kept": "skipped",
        "grown": "resent",
    }
    files = list_parquet_files(tmp_path / "site")
    assert (
        set(collect_rows(offsite.sync(archive), "action")) == {("skipped",)}
        and list_parquet_files(tmp_path / "site") == files
    )
    assert_same_rows(collect_rows(offsite.read()), collect_rows(archive.read()))


@pytest.mark.parametrize("count", [2000, 8000])
def test_rows_encrypted_per_task_stay_bounded_as_archive_grows(
    spark, monkeypatch, warehouse, tmp_path, count
):
    monkeypatch.setattr("supplytrace.operators.skew.TASK_ROWS", 500)
    records = [
        {"_batch_id": "first" if i % 2 else f"night-{i % 10}"} for i in range(count)
    ]
    archive = warehouse.archive(PURCHASES)
    offsite = OffsiteCopy(spark, str(tmp_path / "site"), PURCHASES, PASSPHRASE)
    archived_df = archive.write_batches(make_df(spark, PURCHASES.raw_schema, records))
    offsite.sync(archive)

    rows_per_task = Counter()
    for file in list_parquet_files(tmp_path / "site"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_per_task.values()) < 1.5 * 500
    assert_same_rows(collect_rows(offsite.read()), collect_rows(archived_df))
