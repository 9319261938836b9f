"""End-to-end tests for the nightly pipeline: initial load, updates, deletes, data loss and crash recovery."""

import shutil
from datetime import timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from supplytrace.functions.dates import utc
from supplytrace.functions.privacy import PrivacyConfig
from supplytrace.ingest.incremental import LoadOptions
from supplytrace.ingest.repair import repair_table
from supplytrace.ingest.retries import RetryPolicy
from supplytrace.marts.gaps import QUANTITY_COLUMNS
from supplytrace.marts.publishing import (
    EVENT_MART,
    GAP_MART,
    INDICATOR_MART,
    LAYOUTS,
    Marts,
)
from supplytrace.marts.reports import (
    compute_control_total,
    count_by_reason,
    count_by_stage,
    list_indicators,
)
from supplytrace.plans.nightly import ValidationMode, rebuild_if_complete, run_nightly
from supplytrace.plans.verification import (
    find_inconsistent_months,
    find_warehouse_issues,
    find_storage_issues,
)
from supplytrace.quality.gate import WARN, check_counts
from supplytrace.schema import BILLING, DELIVERIES, PURCHASES
from supplytrace.sources.warehouse import Warehouse
from tests.building import crash, make_df
from tests.clinic import AUGUST, ITEMS, JULY, to_source_dfs, make_clinic_tables
from tests.comparing import (
    assert_files_sorted,
    assert_same_rows,
    list_parquet_files,
    collect_rows,
)

MART_SIZES = {EVENT_MART: 124, GAP_MART: 10, INDICATOR_MART: 4}


@pytest.fixture(scope="module")
def first_night(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("first-night"), file_rows=7)
    return warehouse, run_nightly(warehouse, to_source_dfs(spark, make_clinic_tables()))


@pytest.fixture
def loaded(spark, first_night, tmp_path):
    """Return an isolated copy of the warehouse after the initial nightly run."""
    return Warehouse(spark, shutil.copytree(first_night[0].root, tmp_path / "copy"))


def get_purchase_totals(warehouse):
    return collect_rows(
        compute_control_total(Marts(warehouse).read(EVENT_MART), PURCHASES),
        "events",
        "cantidad",
    )


def test_initial_run_loads_all_rows_and_publishes_all_marts(first_night):
    warehouse, report = first_night
    assert report.succeeded and report.published == MART_SIZES
    assert [load.rows for load in report.loads] == [30, 50, 19, 25]
    assert not any(check.severity for check in report.checks)
    assert sorted(collect_rows(warehouse.row_counts.read(), "row_count")) == [
        (19,),
        (25,),
        (30,),
        (50,),
    ]
    assert get_purchase_totals(warehouse) == [(30, 5940.0)]
    assert (
        find_warehouse_issues(
            warehouse, {"raw.compras": 30, "raw.entregas_farmacia": 50}
        )
        == []
    )


def test_gap_mart_matches_hand_computed_totals(first_night):
    gaps_df = Marts(first_night[0]).read(GAP_MART)
    assert_same_rows(
        collect_rows(gaps_df, "insumo_codigo", "periodo", *QUANTITY_COLUMNS, "motivo"),
        [
            *[
                (item, JULY, 4.0 * purchased, 0.0, 0.0, 0.0, "sin_entrega")
                for item, (purchased, _) in ITEMS.items()
            ],
            ("JER-21G", AUGUST, 400.0, 120.0, 84.0, 60.0, "discrepancia"),
            ("SUE-1000", AUGUST, 160.0, 60.0, 36.0, 30.0, "discrepancia"),
            ("ATB-AMX", AUGUST, 1000.0, 200.0, 0.0, 100.0, "no_registrado_hc"),
            ("GAS-10", AUGUST, 120.0, 40.0, 0.0, 20.0, "no_registrado_hc"),
            ("DIP-500", AUGUST, 300.0, 80.0, 48.0, 40.0, "discrepancia"),
        ],
    )


def test_reports_summarize_published_marts(first_night):
    marts = Marts(first_night[0])
    stages_df = count_by_stage(marts.read(EVENT_MART))
    reasons_df = count_by_reason(marts.read(GAP_MART))
    assert dict(collect_rows(stages_df)) == {
        "compra": 30,
        "entrega_farmacia": 50,
        "hc": 19,
        "facturacion": 25,
    }
    assert dict(collect_rows(reasons_df)) == {
        "sin_entrega": 5,
        "discrepancia": 3,
        "no_registrado_hc": 2,
    }
    assert sorted(
        collect_rows(
            list_indicators(marts.read(INDICATOR_MART)), "indicador", "periodo", "valor"
        )
    ) == [
        ("cobertura_facturacion", JULY, 0.0),
        ("cobertura_facturacion", AUGUST, 0.5),
        ("cobertura_hc", JULY, 0.0),
        ("cobertura_hc", AUGUST, 0.336),
    ]


def test_marts_are_sorted_and_include_build_timestamp(first_night):
    marts = Marts(first_night[0])
    for name, layout in LAYOUTS.items():
        assert_files_sorted(marts.tables[name].location(), *layout.sort_by)
        assert marts.read(name).columns[-1] == "_built_at"
    partition_dirs = {
        path.parent.name
        for path in list_parquet_files(marts.tables[EVENT_MART].location())
    }
    assert partition_dirs == {"month=202607", "month=202608"}


def test_archive_respects_max_rows_per_file(first_night):
    files = list_parquet_files(first_night[0].archive(PURCHASES).path)
    assert sorted(pq.read_metadata(path).num_rows for path in files) == [2, 7, 7, 7, 7]


def test_run_without_changes_loads_no_rows_but_rebuilds_marts(spark, loaded):
    previous_location = Marts(loaded).tables[GAP_MART].location()
    report = run_nightly(loaded, to_source_dfs(spark, make_clinic_tables()))
    assert [load.rows for load in report.loads] == [0, 0, 0, 0]
    assert (
        report.published == MART_SIZES
        and Marts(loaded).tables[GAP_MART].location() != previous_location
    )
    assert loaded.row_counts.read().count() == 8 and loaded.state.read().count() == 4


@pytest.mark.slow
def test_run_retries_transient_connection_errors(spark, loaded):
    sources = to_source_dfs(spark, make_clinic_tables())
    should_fail = cycle([True, False])

    def read_flaky_billing():
        if next(should_fail):
            raise ConnectionRefusedError
        return sources[BILLING]

    retry_options = LoadOptions(retries=RetryPolicy(attempts=2, pause=timedelta(0)))
    assert (
        run_nightly(
            loaded, sources | {BILLING: read_flaky_billing}, options=retry_options
        ).published
        == MART_SIZES
    )


def test_update_is_counted_once_and_delete_only_warns(spark, loaded):
    tables = make_clinic_tables()
    tables[PURCHASES][0] |= {"cantidad": 201, "updated_at": utc(2026, 9, 1)}
    tables[BILLING].pop()
    report = run_nightly(loaded, to_source_dfs(spark, tables))
    assert loaded.raw(PURCHASES).read().filter("id = 1").count() == 2
    assert get_purchase_totals(loaded) == [(30, 5941.0)]
    assert [check.severity for check in report.checks] == [None, None, None, WARN]
    assert report.succeeded and report.published == MART_SIZES


def test_missing_raw_row_blocks_publishing_until_repaired(spark, loaded):
    sources = to_source_dfs(spark, make_clinic_tables())
    raw_table = loaded.raw(PURCHASES)
    previous_locations = [table.location() for table in Marts(loaded).tables.values()]
    raw_table.publish(raw_table.read().filter("id <> 2"))

    report = run_nightly(loaded, sources)
    assert not report.succeeded and not report.published
    assert "ERROR compras: raw lacks 1 source rows" in str(
        report
    ) and "JER-21G" not in str(report)
    assert [
        table.location() for table in Marts(loaded).tables.values()
    ] == previous_locations

    assert repair_table(loaded, PURCHASES, sources[PURCHASES]).rows == 1
    assert repair_table(loaded, PURCHASES, sources[PURCHASES]).rows == 0
    assert rebuild_if_complete(loaded, sources).succeeded


def test_crash_between_mart_writes_is_detected_and_fixed_by_rerun(
    spark, loaded, monkeypatch
):
    tables = make_clinic_tables()
    tables[DELIVERIES][0] |= {"cantidad": 112, "updated_at": utc(2026, 9, 1)}
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr("supplytrace.marts.publishing.build_gaps", crash)
        run_nightly(loaded, to_source_dfs(spark, tables))
    assert find_warehouse_issues(loaded, {}) == ["The marts disagree on 1 months"]

    restarted = Warehouse(spark, loaded.root)
    assert run_nightly(restarted, to_source_dfs(spark, tables)).published == MART_SIZES
    assert set(collect_rows(Marts(restarted).read(INDICATOR_MART), "denominador")) == {
        (0.0,),
        (600.0,),
    }
    assert find_inconsistent_months(Marts(restarted)).isEmpty()


def test_verification_reports_all_issues(spark, warehouse):
    warehouse.raw(PURCHASES).append(make_df(spark, PURCHASES.raw_schema, [{}, {}]))
    row_count_issue, archive_issue = find_warehouse_issues(
        warehouse, {"raw.compras": 2, "raw.facturacion": 0}
    )
    assert row_count_issue.endswith(
        "in raw.entregas_farmacia, raw.hc_registros, marts."
        + ", marts.".join(MART_SIZES)
    )
    assert archive_issue == "1 batches of raw.compras are not fully archived"


def test_missing_id_masked_by_delete_blocks_publishing_until_repaired(spark, loaded):
    tables = make_clinic_tables()
    tables[PURCHASES][-1] = tables[PURCHASES][-1] | {"id": 10**6}
    sources = to_source_dfs(spark, tables)
    assert not any(
        check.severity
        for check in check_counts(sources, loaded.raws(), loaded.state.read())
    )

    blocked = rebuild_if_complete(loaded, sources, gate=ValidationMode.IDS)
    assert (
        not blocked.published
        and "ERROR compras: raw lacks 1 source ids and keeps 1 deleted ones"
        in str(blocked)
    )
    repaired = run_nightly(loaded, sources, gate=ValidationMode.REPAIR)
    assert repaired.published[EVENT_MART] == 125 and [
        repair.rows for repair in repaired.repairs
    ] == [1, 0, 0, 0]
    assert [check.severity for check in repaired.checks] == [WARN, None, None, None]


def test_sql_queries_return_only_pseudonyms_after_pseudonymized_rebuild(spark, loaded):
    spark.sql("CREATE DATABASE IF NOT EXISTS dashboards")
    for database in (None, "dashboards"):
        Marts(loaded).offer_to_sql(database)
    reopened = Warehouse(spark, loaded.root)
    # The pepper is a dummy value, not a real secret.
    Marts(reopened).rebuild(
        reopened.raws(), PrivacyConfig(pseudonymize=True, pepper="made-up-pepper")
    )
    for name in (EVENT_MART, f"dashboards.{EVENT_MART}"):
        assert set(
            collect_rows(
                spark.sql(f"SELECT length(paciente_ref) FROM {name} WHERE stage = 'hc'")
            )
        ) == {(64,)}

    Path(Marts(reopened).tables[GAP_MART].path, "v0000000009-killed").mkdir()
    partial_write_issue, pii_issue = find_storage_issues(Marts(reopened))
    assert partial_write_issue.endswith("killed is unfinished") and pii_issue.endswith(
        "holds plain chart numbers"
    )
