"""End-to-end tests for the command-line interface."""

import re

import pytest

from supplytrace.cli.main import main
from supplytrace.cli.options import duration, instant
from supplytrace.ingest.snapshots import read_change_history
from supplytrace.jobs import PACKAGE, discover_jobs
from supplytrace.marts.publishing import LAYOUTS
from supplytrace.schema import PURCHASES, STOCK
from supplytrace.sources.dataset import Dataset
from supplytrace.streaming.gaps import StreamingGapMart
from tests.building import hour, write_dataset
from tests.clinic import ITEMS, make_clinic_tables
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    tables = {stage.name: rows for stage, rows in make_clinic_tables().items()}
    export_rows = [
        {
            "fecha": "2026-01-02",
            "cantidad": quantity,
            "updated_at": "2026-01-02 10:00:00",
        }
        for quantity in ("1", "one")
    ]
    return write_dataset(
        tmp_path_factory.mktemp("source"),
        **tables,
        existencias=[{"captured_at": hour(0)}],
        insumos=[{"codigo": "GAUZE"}],
        backfill_entregas=export_rows,
    )


@pytest.fixture(scope="module")
def root(spark, source, tmp_path_factory):
    """Return the warehouse root after one nightly run with pseudonymization enabled, using a dummy pepper."""
    warehouse_dir = tmp_path_factory.mktemp("operated")
    spark.sql("CREATE DATABASE IF NOT EXISTS marts")
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("PSEUDONYMIZE", "1")
        patch.setenv("PSEUDONYM_PEPPER", "made-up-pepper")
        assert (
            run(
                f"nightly --warehouse {warehouse_dir} --source {source} --database marts"
            )
            == 0
        )
    return warehouse_dir


def run(command, *extra_args):
    return main([*command.split(), *extra_args])


def test_marts_are_registered_in_catalog_with_hashed_chart_numbers(spark, root):
    assert {
        table.name
        for table in spark.catalog.listTables("marts")
        if not table.isTemporary
    } == set(LAYOUTS)
    assert set(
        collect_rows(spark.sql("SELECT length(paciente_ref) FROM marts.insumo_evento"))
    ) == {(0,), (64,)}


def test_sql_command_queries_marts(root, capsys):
    assert (
        run(
            f"sql --warehouse {root}",
            "SELECT sum(cantidad) FROM insumo_evento WHERE stage = 'compra'",
        )
        == 0
    )
    assert "5940.0" in capsys.readouterr().out


def test_checks_set_exit_status(root, source, tmp_path, capsys):
    assert run(f"verify --warehouse {root} --expect raw.compras 31") == 1
    assert capsys.readouterr().out == "Unexpected row counts in raw.compras\n"
    assert run(f"freshness --warehouse {root} --source {source}") == 0
    assert run(f"freshness --warehouse {tmp_path} --source {source}") == 1


def test_backup_drill_restore_and_replay_commands(spark, root, tmp_path, capsys):
    (ingested_at,) = collect_rows(Dataset(spark, root).raw(PURCHASES), "_ingested_at")[
        0
    ]
    backup_dir = tmp_path / "vault"
    restore_dir = tmp_path / "other"
    assert run(f"backups --vault {backup_dir}") == 1
    assert (
        run(f"backup --warehouse {root} --vault {backup_dir} --full")
        == run(f"backups --vault {backup_dir}")
        == 0
    )
    for command in (
        f"drill --warehouse {root} --vault {backup_dir} --month 202607 --day {ingested_at.date()}",
        f"restore --warehouse {restore_dir} --vault {backup_dir} --no-archive",
        f"replay --warehouse {root} --into {restore_dir}",
        f"compact --warehouse {restore_dir}",
    ):
        assert run(f"{command} --table compras") == 0
    assert "compras: compacted 30 rows" in capsys.readouterr().out
    run(f"leftovers --warehouse {restore_dir}")
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_offsite_archive_round_trip(root, warehouse, tmp_path, monkeypatch, capsys):
    # Dummy passphrase for testing only.
    monkeypatch.setenv("OFFSITE_PASSPHRASE", "made-up-passphrase")
    run(f"offsite --warehouse {root} --site {tmp_path}/site --table compras")
    run(
        f"offsite --warehouse {warehouse.root} --site {tmp_path}/site --table compras --fetch"
    )
    assert capsys.readouterr().out.splitlines() == [
        "compras: 1 sent",
        "compras: fetched 30 rows",
    ]


def test_catch_up_rewind_repair_and_backfill_commands(spark, source, tmp_path, capsys):
    run(f"catch-up --warehouse {tmp_path} --source {source} --table compras --span 30d")
    run(f"rewind --warehouse {tmp_path} --table compras --to 2026-08-01")
    run(f"repair --warehouse {tmp_path} --source {source} --table compras")
    run(f"backfill --warehouse {tmp_path} --data {source}")
    assert capsys.readouterr().out.splitlines() == [
        "compras: loaded 25 rows, watermark 2026-08-03T14:00:00+00:00",
        "compras: loaded 5 rows, watermark 2026-08-10T14:00:00+00:00",
        "compras: loaded 0 rows, watermark 2026-08-01T00:00:00+00:00",
        "entregas_farmacia: loaded 1 rows, quarantined 1",
    ]


def test_capture_command_records_stock_snapshot(source, warehouse):
    run(f"capture --warehouse {warehouse.root} --source {source}")
    assert read_change_history(warehouse, STOCK).count() == 1


def test_follow_command_output_matches_published_gap_mart(spark, root, tmp_path):
    run(f"follow --warehouse {root} --into {tmp_path}")
    streamed_df = StreamingGapMart(spark, str(tmp_path)).read()
    assert_same_rows(
        collect_rows(streamed_df),
        collect_rows(spark.table("marts.trazabilidad_gap"), *streamed_df.columns),
    )


def test_job_command_passes_options_as_job_parameters(spark, root, tmp_path):
    run(
        f"job event_slice --data {root} --output {tmp_path}/slice --stages compra --last 2026-07-06 --units",
        "",
    )
    run(
        f"job recent_row_counts --data {root} --output {tmp_path}/counts --entries 1 --recorded"
    )
    assert spark.read.parquet(f"{tmp_path}/slice").count() == len(ITEMS)
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/counts"), "table_name", "row_count"
    ) == [("compras", 30)]


def test_job_command_does_not_fall_back_to_default_pepper(root, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_PEPPER", raising=False)
    with pytest.raises(ValueError, match="pepper"):
        run(f"job patient_supply_episodes --data {root}")


def test_every_job_is_documented():
    job_docs = (PACKAGE.parent / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)` \|", job_docs, re.MULTILINE)) == set(
        discover_jobs()
    )


def test_parses_timestamps_and_durations():
    assert instant("2026-01-01") == instant("2025-12-31T21:00-03:00") == hour(0)
    assert duration("1.5d") == duration("36h")
    with pytest.raises(ValueError):
        duration("90")
