"""Tests that table publishes are atomic and that a run only deletes files it wrote."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from supplytrace.schema import DELIVERIES, PURCHASES
from supplytrace.scratch import clear_scratch, materialize, materialized
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.files import CommitLog, FileSystem
from supplytrace.sources.table import Layout, StoredTable
from supplytrace.sources.warehouse import Warehouse
from tests.building import crash, day, inject_task_failure, make_df, write_dataset
from tests.comparing import (
    assert_same_rows,
    list_parquet_files,
    get_physical_plan,
    collect_rows,
)

MONTHLY_LAYOUT = Layout(("id",), month_of="fecha")


@pytest.fixture
def rows(spark):
    return make_df(
        spark, DELIVERIES.schema, [{"fecha": day(20 * i)} for i in range(4)]
    ).coalesce(2)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), layout=MONTHLY_LAYOUT)


def test_unwritten_table_reads_as_empty_only_with_declared_schema(warehouse, table):
    assert collect_rows(warehouse.raw(DELIVERIES).read()) == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_publish_rolls_back_without_orphan_files(table, rows):
    assert table.publish(rows.filter("id = 1")) == 1
    with pytest.raises(PySparkException):
        table.publish(inject_task_failure(rows, "id = 4"))
    assert collect_rows(table.read(), "id") == [(1,)]
    assert table.publish(rows) == 4
    assert len(list(Path(table.path).iterdir())) == 2 and table.leftovers() == []


def test_readers_see_previous_version_until_commit(spark, table, rows):
    table.publish(rows.filter("id = 1"))
    with pytest.raises(SystemExit), CommitLog(
        spark, table.path
    ).writing() as staged_version:
        MONTHLY_LAYOUT.write(rows, staged_version.path)
        assert table.read().count() == 1 and table.leftovers() == [staged_version.path]
        crash()


def test_schema_change_applies_while_existing_reader_keeps_its_snapshot(table, rows):
    table.publish(rows.select("id", "fecha"))
    snapshot_df = table.read()
    table.publish(
        rows.select("id", "fecha", "unidad").filter("id = 1"), built_by="test"
    )
    assert (
        table.read().columns == ["id", "fecha", "unidad"]
        and table.note()["built_by"] == "test"
    )
    assert snapshot_df.count() == 4


def test_versions_from_earlier_runs_are_listed_but_not_deleted(spark, table, rows):
    table.publish(rows)
    first_version_path = table.location()
    later_run_table = StoredTable(spark, table.path, layout=MONTHLY_LAYOUT)
    for _ in range(3):
        later_run_table.publish(rows)
    assert later_run_table.leftovers() == [first_version_path]
    assert len(list(Path(table.path).iterdir())) == 3


def test_preexisting_directory_cannot_be_recreated_or_deleted(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.create_folder(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.discard(str(tmp_path))


@pytest.mark.parametrize("view", ["offered", "default.offered_to_all"])
def test_view_reflects_publish_from_later_run(spark, table, rows, view):
    table.publish(rows.filter("id = 0"))
    table.offer_as(view)
    assert spark.table(view).dtypes == rows.dtypes and spark.table(view).isEmpty()
    StoredTable(spark, table.path, layout=MONTHLY_LAYOUT).publish(rows)
    reader_session = spark.newSession() if "." in view else spark
    assert_same_rows(collect_rows(reader_session.table(view)), collect_rows(rows))


def test_append_to_month_partition_is_atomic(spark, warehouse):
    raw_table = warehouse.raw(DELIVERIES)
    df = make_df(spark, DELIVERIES.raw_schema, [{}, {}, {}, {"fecha": day(40)}])
    raw_table.append(df.filter("id IN (1, 4)"))
    feb_files = list_parquet_files(f"{raw_table.location()}/raw_month=202602")
    with pytest.raises(OSError, match="1 rows instead of 2"):
        raw_table.append_month(df.filter("id = 2"), 202601, expected=2)
    assert raw_table.read().count() == 2 and raw_table.leftovers() == []
    raw_table.append_month(df.filter("id IN (2, 3)"), 202601, expected=2)
    assert_same_rows(collect_rows(raw_table.read()), collect_rows(df))
    assert (
        list_parquet_files(f"{raw_table.location()}/raw_month=202602") == feb_files
        and len(raw_table.leftovers()) == 1
    )


def test_month_filter_prunes_partitions(table, rows):
    table.publish(rows)
    assert re.search(
        r"PartitionFilters: .*202602",
        get_physical_plan(table.scan().filter("month = 202602")),
    )


def test_working_copy_extends_base_dataset_without_modifying_it(spark, tmp_path):
    base = Dataset(spark, write_dataset(tmp_path, raw_compras=[{}]))
    working_copy = Warehouse.working_copy(base)
    working_copy.raw(PURCHASES).append(
        make_df(spark, PURCHASES.raw_schema, [{"id": 2}])
    )
    assert (
        working_copy.raw(PURCHASES).read().count(),
        base.raw(PURCHASES).count(),
    ) == (2, 1)


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "unrelated").touch()
    assert materialize(session.range(5)).count() == 5 and list_parquet_files(tmp_path)
    clear_scratch()
    assert [path.name for path in tmp_path.iterdir()] == ["unrelated"]


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(5)) as df:
        files = [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]
        assert df.count() == 5 and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
