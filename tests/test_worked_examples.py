"""Tests for the analysis, history and quality jobs on small inputs, with expected results computed by hand, not SQL."""

from collections import Counter
from datetime import date

import pytest

from supplytrace.functions.dates import MICROSECOND
from supplytrace.jobs import discover_jobs
from tests.building import day, hour, write_dataset
from tests.comparing import collect_rows

DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
CATALOG = [{"codigo": "GAUZE", "nombre": "Apósito x", "familia": "dressings"}]
INGEST_STATE_ROWS = [
    {"table_name": "compras", "watermark": hour(0), "last_ingested_at": hour(1)}
]
ORDER_MOVED_ACROSS_YEAR_BOUNDARY = [
    {
        "id": 1,
        "fecha": day(-1),
        "cantidad": 2,
        "updated_at": hour(-5),
        "_ingested_at": hour(0) - MICROSECOND,
    },
    {
        "id": 1,
        "fecha": day(0),
        "cantidad": 4,
        "updated_at": hour(-1),
        "_ingested_at": hour(0),
    },
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_dataset(tmp_path, **tables)
    )


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def expect(result_df, columns, *expected_rows):
    assert Counter(collect_rows(result_df, *columns.split())) == Counter(expected_rows)


def test_counterparties_are_accent_sensitive_and_case_insensitive_and_ties_share_rank(
    run,
):
    purchases = records(
        "proveedor cantidad", (" Ñu ", 3), ("ñu", 1), ("nu", 4), ("", 2)
    )
    shares_df = run("counterparty_shares", raw_compras=purchases)
    expect(
        shares_df,
        "party events share position",
        ("ñu", 2, 0.4, 1),
        ("nu", 1, 0.4, 1),
        ("", 1, 0.2, 3),
    )


def test_subtotals_are_ratios_of_sums_and_include_items_without_a_family(run):
    deliveries = [{}, {"insumo_codigo": "UNLISTED", "cantidad": 3}]
    coverage_df = run(
        "coverage_by_family",
        insumos=CATALOG,
        raw_entregas_farmacia=deliveries,
        raw_hc_registros=[{}],
    )
    family_rows = [
        (level, *row)
        for level in ("family", "family_month")
        for row in (("dressings", 1), (None, 0))
    ]
    expect(
        coverage_df,
        "level familia cobertura_hc",
        *family_rows,
        ("month", None, 0.25),
        ("total", None, 0.25)
    )


def test_last_purchase_includes_same_day_but_excludes_zero_quantity_and_later_purchases(
    run,
):
    purchases = records(
        "fecha cantidad", (day(0), 1), (day(0), 1), (day(1), 0), (day(3), 1)
    )
    deliveries = [{"fecha": day(offset)} for offset in (-1, 0, 2)]
    matches_df = run(
        "delivery_last_purchase", compras=purchases, entregas_farmacia=deliveries
    )
    expect(
        matches_df,
        "entrega_id compra_id days_since",
        (1, None, None),
        (2, 2, 0),
        (3, 2, 2),
    )


def test_fifo_allocates_from_later_purchases_and_leaves_remainder_unmatched(run):
    purchases = records("fecha cantidad", (day(0), 2), (day(5), 1), (day(0), -4))
    deliveries = records("fecha cantidad", (day(1), 1.5), (day(2), 2))
    allocations_df = run(
        "fifo_purchase_to_delivery", compras=purchases, entregas_farmacia=deliveries
    )
    expected = (1, 1, 1.5, 1), (2, 1, 0.5, 2), (2, 2, 1, -3), (2, None, 0.5, None)
    expect(allocations_df, "entrega_id compra_id cantidad days_held", *expected)


def test_week_spine_spans_first_monday_to_last_sunday(run):
    dates = date(2024, 12, 29), date(2024, 12, 30), date(2026, 4, 5), date(2026, 4, 6)
    spine_df = run(
        "item_week_spine",
        insumos=CATALOG,
        entregas_farmacia=[{"fecha": dt} for dt in dates],
    )
    assert spine_df.count() == 66
    expect(
        spine_df.filter("deliveries > 0"),
        "week_start deliveries",
        (date(2024, 12, 30), 1),
        (date(2026, 3, 30), 1),
    )


def test_deliveries_are_numbered_by_day_and_then_by_id(run):
    deliveries = records(
        "fecha insumo_codigo", (day(1), "X"), (day(0), "Y"), (day(0), "X")
    )
    expected = (
        (2, 1, 1, "RM-Y-20260101", "B"),
        (3, 2, 1, "RM-X-20260101", "C"),
        (1, 3, 2, "RM-X-20260102", "A"),
    )
    expect(
        run("number_deliveries", entregas_farmacia=deliveries),
        "id seq item_seq documento review_group",
        *expected
    )


def test_unrecorded_item_outside_top_ten_counts_only_in_share_denominator(run):
    deliveries = [{"insumo_codigo": code} for code in ["GAUZE", *"aJIHGFEDCBA"]]
    top_df = run(
        "top_unrecorded_items", raw_entregas_farmacia=deliveries, raw_hc_registros=[{}]
    )
    expect(
        top_df,
        "position insumo_codigo share",
        *((rank, code, 1 / 11) for rank, code in enumerate("ABCDEFGHIJ", 1))
    )


def test_returns_and_excess_clinical_records_do_not_reduce_ward_unrecorded_quantity(
    run,
):
    deliveries = [
        ("GAUZE", "A", 3),
        ("GAUZE", "", 1),
        ("GAUZE", "A", -9),
        ("TAPE", "A", 1),
    ]
    wards_df = run(
        "ward_unrecorded_deliveries",
        raw_entregas_farmacia=records(
            "insumo_codigo sector_destino cantidad", *deliveries
        ),
        raw_hc_registros=records("insumo_codigo cantidad", ("GAUZE", 2), ("TAPE", 5)),
    )
    expect(wards_df, "sector_destino delivered unrecorded", ("A", 4, 1.5), ("", 1, 0.5))


def test_audit_ignores_reloads_and_flags_corrections_with_unchanged_timestamp_as_silent(
    run,
):
    versions = [(0, 1, 1, ""), (0, 2, 1, ""), (0, 3, -0.3, ""), (4, 5, -0.3, " ")]
    rows = [
        (1, hour(update_hour), hour(ingest_hour), *values)
        for update_hour, ingest_hour, *values in versions
    ]
    audit_df = run(
        "correction_audit",
        raw_compras=records("id updated_at _ingested_at cantidad proveedor", *rows),
    )
    expected = ("cantidad", "1.00", "-0.30", True), ("proveedor", "", " ", False)
    expect(audit_df, "column_name old_value new_value silent", *expected)


def test_load_at_midnight_belongs_to_next_vintage(run):
    vintages_df = run(
        "coverage_vintages", raw_entregas_farmacia=ORDER_MOVED_ACROSS_YEAR_BOUNDARY
    )
    expect(
        vintages_df,
        "as_of periodo qty_entrega",
        (JANUARY, DECEMBER, 2),
        (FEBRUARY, JANUARY, 4),
    )


def test_row_moved_out_of_closed_month_restates_only_that_month(run):
    restatements_df = run(
        "gap_restatements", raw_entregas_farmacia=ORDER_MOVED_ACROSS_YEAR_BOUNDARY
    )
    expect(
        restatements_df,
        "periodo old_entrega new_entrega new_motivo",
        (DECEMBER, 2, 0, "sin_entrega"),
    )


def test_batch_watermark_is_monotonic_and_row_at_watermark_counts_as_reread(run):
    versions = [
        ("a", 1, 5, 6),
        ("a", 1, 5, 6),
        ("b", 2, 3, 7),
        ("c", 3, 5, 8),
        ("c", 4, 6, 8),
    ]
    rows = [
        (batch, key, hour(update_hour), hour(ingest_hour))
        for batch, key, update_hour, ingest_hour in versions
    ]
    stats_df = run(
        "raw_batch_stats",
        raw_compras=records("_batch_id id updated_at _ingested_at", *rows),
    )
    expected = ("a", 2, 1, hour(5), 0), ("b", 1, 1, hour(5), 1), ("c", 2, 2, hour(6), 1)
    expect(
        stats_df, "batch_id stored_rows distinct_ids watermark reread_rows", *expected
    )


def test_version_counts_distinguish_duplicates_reloads_updates_and_same_month_across_years(
    run,
):
    versions = [(0, 1, 0), (0, 1, 0), (0, 2, 0), (2, 3, -365)]
    rows = [
        (1, hour(update_hour), hour(ingest_hour), day(offset))
        for update_hour, ingest_hour, offset in versions
    ]
    counts_df = run(
        "version_counts", raw_compras=records("id updated_at _ingested_at fecha", *rows)
    )
    expect(counts_df, "stored_rows extracts versions months", (4, 3, 2, 2))


def test_validity_interval_opens_for_reverted_values_but_not_unchanged_versions(run):
    versions = [(0, 1, 9), (0, 2, 1), (3, 4, 1), (5, 6, 2), (7, 8, 1)]
    rows = [
        (1, hour(update_hour), hour(ingest_hour), quantity)
        for update_hour, ingest_hour, quantity in versions
    ]
    intervals_df = run(
        "version_intervals",
        raw_entregas_farmacia=records("id updated_at _ingested_at cantidad", *rows),
    )
    expected = (1, 1, hour(0), hour(5)), (2, 2, hour(5), hour(7)), (3, 1, hour(7), None)
    expect(intervals_df, "version cantidad valid_from valid_to", *expected)


def test_fuzzy_match_counts_accent_as_one_edit_and_rejects_different_sizes_and_transpositions(
    run,
):
    names = "Gasa 10", "GASA10", "Gása 10", "Gasa 11", "Gaas 10"
    pairs_df = run(
        "catalog_duplicate_items",
        insumos=records("codigo nombre", *zip("ABCDE", names)),
    )
    expect(
        pairs_df,
        "codigo_a codigo_b distance",
        ("A", "B", 0),
        ("A", "C", 1),
        ("B", "C", 1),
    )


def test_null_ids_are_not_duplicates_and_empty_strings_are_not_null(run):
    backfill_rows = records(
        "id fecha cantidad updated_at",
        *((key, "", "", "") for key in (1, 1, 1, None, None))
    )
    checks_df = run("constraint_check", backfill_entregas=backfill_rows)
    expect(checks_df, "rows_checked", *[(5,)] * 11)
    expect(
        checks_df.filter("NOT passed"),
        "rule violations",
        ("not_null", 2),
        ("duplicate_keys", 1),
        ("surplus_rows", 2),
    )


def test_deleted_row_impact_uses_latest_version_quantity(run):
    raw_rows = records(
        "id cantidad _ingested_at", (1, 3, hour(1)), (2, 9, hour(1)), (2, 1, hour(2))
    )
    impact_df = run("deleted_rows_impact", raw_compras=raw_rows, compras=[{}])
    expect(impact_df, "events cantidad deleted_events deleted_share", (2, 4, 1, 0.25))


def test_load_can_be_flagged_as_both_late_and_watermark_rewind(run):
    loads = (
        ("a", hour(0), hour(0)),
        ("b", hour(0), hour(27)),
        ("c", hour(-1), hour(54) + MICROSECOND),
    )
    state_rows = records(
        "table_name last_batch_id watermark last_ingested_at",
        *(("compras", *load) for load in loads)
    )
    incidents_df = run(
        "ingest_log_incidents",
        ingest_state=state_rows * 2,
        raw_compras=records("_batch_id", *"axx"),
    )
    expected = (
        ("late_load", "c", 27 * 3600),
        ("rewind", "c", 3600),
        ("uncommitted", "x", 2),
    )
    expect(incidents_df, "incident batch_id amount", *expected)


def test_decomposed_accent_is_cosmetic_and_missing_accent_is_a_rename(run):
    labels = (
        ("Apósito x", ""),
        (" APÓSITO  x", ""),
        ("Aposito x", ""),
        ("Apósito x", "box"),
    )
    drift_df = run(
        "item_label_drift",
        insumos=CATALOG,
        compras=records("insumo_nombre unidad", *labels),
    )
    expect(
        drift_df,
        "total_rows cosmetic_rows renamed_rows other_unit_rows spellings",
        (4, 1, 1, 1, 3),
    )


def test_codes_link_transitively_across_tables_but_ids_are_scoped_per_table(run):
    def make_versions(*codes):
        return [
            {"id": 1, "insumo_codigo": code, "_ingested_at": hour(offset)}
            for offset, code in enumerate(codes)
        ]

    tables = {
        "raw_compras": make_versions(*"BC"),
        "raw_facturacion": make_versions(*"CA"),
        "raw_hc_registros": make_versions("Z"),
    }
    expected = ("A", "A", 3, 1), ("B", "A", 3, 1), ("C", "A", 3, 2)
    expect(
        run("miscoded_item_groups", **tables),
        "insumo_codigo group_code group_size direct_links",
        *expected
    )


def test_orphan_check_flags_padded_codes_and_ignores_nulls(run):
    raw_rows = records("id insumo_codigo", (1, "GAUZE"), (7, "GAUZE "), (7, "GAUZE "))
    stock_rows = [{"insumo_codigo": None, "captured_at": hour(0)}]
    orphans_df = run(
        "orphan_item_codes",
        insumos=CATALOG,
        raw_compras=raw_rows,
        existencias=stock_rows,
    )
    expect(
        orphans_df,
        "table_name insumo_codigo orphan_rows distinct_ids min_id",
        ("raw_compras", "GAUZE ", 2, 1, 7),
    )


def test_key_reconciliation_finds_missing_and_deleted_ids_that_cancel_out_in_row_counts(
    run,
):
    source_rows = [{}, {"updated_at": hour(0) + MICROSECOND}]
    tables = {
        "compras": source_rows,
        "raw_compras": [{"id": 3}] * 2,
        "ingest_state": INGEST_STATE_ROWS,
    }
    expect(
        run("raw_matches_source", **tables), "passed marts_allowed", *[(True, True)] * 4
    )
    expect(
        run("reconcile_keys", **tables),
        "id finding",
        (1, "missing_in_raw"),
        (3, "deleted_at_source"),
    )


def test_row_is_stale_only_if_updated_at_or_before_watermark(run):
    source_rows = records(
        "cantidad proveedor updated_at",
        (1.01, "x", hour(0)),
        (5, "", hour(0) + MICROSECOND),
    )
    stale_df = run(
        "stale_raw_rows",
        compras=source_rows,
        raw_compras=[{}, {}],
        ingest_state=INGEST_STATE_ROWS,
    )
    expect(
        stale_df,
        "id differing_columns cantidad_difference",
        (1, "cantidad,proveedor", 0.01),
    )
