"""Boundary tests for job thresholds, with expected rows computed by hand independently of the reference SQL."""

from datetime import date

import pytest

from supplytrace.analytics.coverage import gap_reason_transitions, gap_streaks
from supplytrace.analytics.coverage_change import coverage_change_drivers
from supplytrace.analytics.deliveries import (
    business_day_deliveries,
    frequent_supply_kits,
)
from supplytrace.analytics.exposure import patient_reidentification_risk
from supplytrace.analytics.patients import patient_supply_episodes
from supplytrace.analytics.stock import (
    running_stock_balance,
    stock_flow_reconciliation,
    stockout_spells,
)
from supplytrace.analytics.tracing import unbilled_clinical_use
from supplytrace.functions.dates import MICROSECOND
from supplytrace.quality.entries import duplicate_billing_lines, quantity_outliers
from supplytrace.quality.monitoring import ingest_freshness
from tests.building import day, hour, write_dataset
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, write_dataset(tmp_path, **tables), *args
    )


def test_episode_ends_only_when_gap_exceeds_seven_days(run):
    records = [{"nro_historia": "A", "fecha": day(offset)} for offset in (0, 7, 15)]
    episodes_df = run(patient_supply_episodes, raw_hc_registros=records)
    assert sorted(collect_rows(episodes_df, "first_fecha", "last_fecha")) == [
        (day(0), day(7)),
        (day(15), day(15)),
    ]


def test_table_is_stale_only_after_27_hours(run):
    load_times = {"compras": hour(0), "facturacion": hour(0) - MICROSECOND}
    state = [
        {"table_name": table, "watermark": ts, "last_ingested_at": ts}
        for table, ts in load_times.items()
    ]
    stale_by_table = dict(
        collect_rows(
            run(ingest_freshness, hour(27), ingest_state=state), "table_name", "stale"
        )
    )
    assert (stale_by_table["compras"], stale_by_table["facturacion"]) == (False, True)


def test_rolling_usage_window_covers_28_days_including_current_day(run):
    deliveries = [
        {"fecha": day(offset), "cantidad": quantity}
        for offset, quantity in ((0, 1), (27, 10), (28, 100))
    ]
    balance_df = run(
        running_stock_balance,
        raw_compras=[{"cantidad": 221}],
        raw_entregas_farmacia=deliveries,
    )
    assert sorted(collect_rows(balance_df, "delivered_28d", "balance")) == [
        (1, 220),
        (11, 210),
        (110, 110),
    ]
    assert min(collect_rows(balance_df, "days_of_cover")) == (28,)


def test_quantity_is_outlier_only_beyond_six_median_absolute_deviations(run):
    quantities = [9, 9, 9, 9, 10, 10, 10, 11, 11, 16, "16.01"]
    outliers_df = run(
        quantity_outliers,
        entregas_farmacia=[{"cantidad": quantity} for quantity in quantities],
    )
    assert collect_rows(outliers_df, "id", "median_cantidad", "mad") == [(11, 10, 1)]


def test_streak_spans_year_boundary_and_ends_at_missing_month(run):
    dates = [day(-61), day(-31), day(0), day(59), day(90)]
    (streak,) = collect_rows(
        run(
            gap_streaks,
            raw_entregas_farmacia=[{"fecha": delivery_date} for delivery_date in dates],
        )
    )
    assert streak[:4] == ("GAUZE", date(2025, 11, 1), date(2026, 1, 1), 3)


def test_gap_reason_transition_spans_year_boundary(run):
    deliveries = [{"fecha": day(-1)}, {"fecha": day(0)}]
    transitions_df = run(
        gap_reason_transitions,
        raw_entregas_farmacia=deliveries,
        raw_hc_registros=[{}],
        raw_facturacion=[{}],
    )
    assert [row[:3] for row in collect_rows(transitions_df)] == [
        ("no_registrado_hc_ni_facturacion", "completo", 1)
    ]


def test_bill_matches_only_from_0_to_30_days_after_clinical_use(run):
    bills = [
        {"cantidad": quantity, "fecha": day(offset)}
        for quantity, offset in ((1, 30), (2, 31), (3, -1), (4, 0))
    ]
    records = [{"cantidad": quantity} for quantity in (1, 2, 3, 4)]
    tables = {
        "hc_registros": records,
        "raw_hc_registros": records,
        "facturacion": bills,
        "raw_facturacion": bills,
    }
    assert sorted(
        row[0] for row in collect_rows(run(unbilled_clinical_use, **tables))
    ) == [2, 3]


def test_business_day_deliveries_exclude_weekends(run):
    friday_to_monday = [{"fecha": day(offset)} for offset in (1, 2, 3, 4)]
    result_df = run(
        business_day_deliveries,
        entregas_farmacia=friday_to_monday,
        raw_entregas_farmacia=friday_to_monday,
    )
    assert sorted(collect_rows(result_df, "id")) == [(1,), (4,)]


def test_null_quantity_does_not_end_stockout(run):
    snapshots = [
        {"id": 1, "captured_at": hour(offset), "cantidad": quantity}
        for offset, quantity in enumerate((1, 0, None, -2, 5, 0))
    ]
    stockouts = collect_rows(
        run(stockout_spells, existencias=snapshots),
        "started_at",
        "captures",
        "restocked_at",
    )
    assert sorted(stockouts) == [(hour(1), 2, hour(4)), (hour(5), 1, None)]


def test_corrected_or_uninvoiced_billing_lines_are_not_duplicates(run):
    lines = [{"id": line_id, "nro_factura": "F"} for line_id in (1, 2, 3)] + [
        {"id": 4},
        {"id": 5},
    ]
    corrected_line = {"id": 1, "nro_factura": "F", "cantidad": 2, "updated_at": hour(1)}
    assert collect_rows(
        run(duplicate_billing_lines, raw_facturacion=[*lines, corrected_line]),
        "id",
        "original_id",
    ) == [(3, 2)]


def test_kits_require_five_delivery_notes_and_have_unique_names(run):
    delivery_notes = (
        [("A+B", "C")] * 5
        + [("A", "B+C")] * 5
        + [("D\\", "E")] * 5
        + [("D\\", "F")] * 4
        + [("D\\",)]
    )
    lines = [
        {"nro_remito": str(note_id), "insumo_codigo": code}
        for note_id, codes in enumerate(delivery_notes)
        for code in codes
    ]
    kits = collect_rows(
        run(frequent_supply_kits, entregas_farmacia=lines), "kit", "notes", "confidence"
    )
    assert sorted(kits) == [(r"A+B\+C", 5, 1), (r"A\+B+C", 5, 1), (r"D\\+E", 5, 0.5)]


def test_stock_period_includes_start_date_and_excludes_end_date(run):
    snapshots = [(1, -30, 99), (1, -1, 10), (1, -1, 10), (2, -1, None), (1, 24 * 9, 4)]
    stock = [
        {"id": stock_id, "captured_at": hour(offset), "cantidad": quantity}
        for stock_id, offset, quantity in snapshots
    ]
    stock.append({"id": 3, "captured_at": hour(-1), "insumo_codigo": "GONE"})
    deliveries = [
        {"fecha": day(offset), "cantidad": quantity}
        for offset, quantity in ((-2, 500), (-1, 3), (9, 700))
    ]
    flows_df = run(
        stock_flow_reconciliation,
        existencias=stock,
        raw_entregas_farmacia=deliveries,
        raw_hc_registros=[{}],
    )
    assert collect_rows(flows_df) == [
        ("GAUZE", hour(-1), hour(24 * 9), 10, 3, 1, 4, 8, 1)
    ]


def test_one_reidentifiable_record_exposes_all_records_of_that_patient(run):
    visits = [("A", 0, "x"), ("B", 0, "y"), ("A", 1, "y"), ("", 5, "z")]
    records = [
        {"nro_historia": chart, "fecha": day(offset), "profesional": clinician}
        for chart, offset, clinician in visits
    ]
    assert sorted(
        collect_rows(run(patient_reidentification_risk, raw_hc_registros=records))
    ) == [
        ("item_day", 3, 2, 2, 1, 1, 2),
        ("item_day_clinician", 3, 2, 3, 3, 2, 3),
        ("item_month", 3, 2, 1, 0, 0, 0),
        ("item_month_clinician", 3, 2, 2, 1, 1, 2),
    ]


def test_coverage_change_decomposes_into_capture_and_mix_effects(run):
    def make_rows(*movements):
        return [
            {"insumo_codigo": item, "fecha": day(offset), "cantidad": quantity}
            for item, offset, quantity in movements
        ]

    deliveries = make_rows(
        ("GOOD", -1, 10),
        ("POOR", -1, 10),
        ("GOOD", 0, 10),
        ("POOR", 0, 30),
        ("NEW", 0, 40),
    )
    records = make_rows(("GOOD", -1, 10), ("GOOD", 0, 10), ("POOR", 0, 6))
    effects_df = run(
        coverage_change_drivers,
        raw_entregas_farmacia=deliveries,
        raw_hc_registros=records,
    )
    expected = [
        ("cobertura_hc", day(0), 2, -0.3, 0.15, -0.25),
        ("cobertura_facturacion", day(0), 2, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(collect_rows(effects_df), expected)
