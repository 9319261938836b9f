"""Tests for edge cases in the marts' business rules and for pseudonymization."""

import re
from decimal import Decimal
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from supplytrace.functions.privacy import PrivacyConfig
from supplytrace.functions.quantities import total
from supplytrace.ingest.watermarks import pending_rows
from supplytrace.marts.events import build_events
from supplytrace.marts.gaps import build_gaps
from supplytrace.marts.indicators import build_indicators
from supplytrace.marts.refresh import refresh_from_raw, get_totals_table
from supplytrace.marts.reports import gap_report
from supplytrace.recovery.backups import BackupStore
from supplytrace.recovery.compaction import compact
from supplytrace.schema import BILLING, DELIVERIES, QUANTITY, STAGES
from supplytrace.sources.dataset import Dataset
from tests.building import day, make_df, hour
from tests.comparing import get_physical_plan, collect_rows

# Dummy chart number and pepper for testing only.
CHART, PEPPER = " CHART-ñ", "made-up-pepper"


def raws(spark, **records):
    return {
        stage: make_df(spark, stage.raw_schema, records.get(stage.prefix, []))
        for stage in STAGES
    }


def test_each_gap_gets_first_matching_reason(spark):
    cases = [
        ([], [5], [5], "sin_entrega"),
        (["0.10", "0.20", "-0.30"], [1], [1], "sin_entrega"),
        ([10], [], [], "no_registrado_hc_ni_facturacion"),
        ([10], [3, -3], [4], "no_registrado_hc"),
        ([10], [4], [], "no_registrado_facturacion"),
        ([10], [10], ["9.99"], "discrepancia"),
        ([10], [12], [10], "discrepancia"),
        (["0.30"], ["0.10", "0.20"], ["0.30"], "completo"),
        ([-2], [-2], [-2], "completo"),
    ]
    records = {
        prefix: [
            {"insumo_codigo": str(i), "cantidad": quantity}
            for i, case in enumerate(cases)
            for quantity in case[stage_index]
        ]
        for stage_index, prefix in enumerate(("entrega", "hc", "facturacion"))
    }
    gaps_df = build_gaps(build_events(raws(spark, **records)))
    assert dict(collect_rows(gaps_df, "insumo_codigo", "motivo")) == {
        str(i): case[-1] for i, case in enumerate(cases)
    }


def test_events_are_deduplicated_by_latest_updated_at_then_ingested_at(spark):
    versions = [
        {"id": 1, "fecha": day(0), "updated_at": hour(1), "_ingested_at": hour(9)},
        {"id": 1, "fecha": day(31), "updated_at": hour(2), "_ingested_at": hour(3)},
        *[{"id": 1, "fecha": day(59), "updated_at": hour(2), "_ingested_at": hour(4)}]
        * 2,
    ]
    events_df = build_events(raws(spark, entrega=versions, compra=[{"id": 1}]))
    assert sorted(collect_rows(events_df, "evento_id", "trazabilidad_id")) == [
        ("compra-1", "GAUZE-2026-01"),
        ("entrega-1", "GAUZE-2026-03"),
    ]


def test_coverage_may_exceed_one_and_is_zero_without_deliveries(spark):
    events_df = build_events(
        raws(
            spark, entrega=[{"cantidad": 10}], hc=[{"cantidad": 12}, {"fecha": day(31)}]
        )
    )
    clinical_coverage_df = build_indicators(build_gaps(events_df)).filter(
        "indicador = 'cobertura_hc'"
    )
    assert dict(collect_rows(clinical_coverage_df, "periodo", "valor")) == {
        day(0): 1.2,
        day(31): 0.0,
    }


@pytest.mark.parametrize("kind", ["double", QUANTITY])
def test_totals_are_exact(spark, kind):
    rng = Random(0)
    limits = [10**digits - 1 for digits in range(1, 13)] * 100
    quantities = [Decimal(rng.randint(-limit, limit)) / 100 for limit in limits]
    df = make_df(
        spark, BILLING.schema, [{"cantidad": quantity} for quantity in quantities]
    )
    assert collect_rows(df.agg(total(col("cantidad").cast(kind)))) == [
        (sum(quantities),)
    ]


def test_totals_may_exceed_64_bits(spark):
    max_quantity = Decimal("9999999999.99")
    assert collect_rows(spark.range(20_000_000).agg(total(lit(max_quantity)))) == [
        (20_000_000 * max_quantity,)
    ]


def test_pseudonymization_is_opt_in():
    assert all(
        PrivacyConfig.from_settings(flag, PEPPER).pseudonymize
        for flag in ("1", " Yes ", "TRUE", "on")
    )
    assert not any(
        PrivacyConfig.from_settings(flag, PEPPER).pseudonymize
        for flag in (None, "", "0", "no")
    )


@pytest.mark.parametrize("pepper", [None, "", " \t"])
def test_pseudonymization_requires_pepper(pepper):
    with pytest.raises(ValueError, match="pepper"):
        PrivacyConfig.from_settings("1", pepper)


def test_only_chart_numbers_are_hashed(spark):
    tables = raws(spark, hc=[{"nro_historia": CHART}], compra=[{}])
    hashed_df = build_events(tables, PrivacyConfig.from_settings("on", f" {PEPPER} "))
    digest = sha256((CHART + PEPPER).encode()).hexdigest()
    assert dict(collect_rows(hashed_df, "stage", "paciente_ref")) == {
        "hc": digest,
        "compra": "",
    }
    assert dict(collect_rows(build_events(tables), "stage", "paciente_ref")) == {
        "hc": CHART,
        "compra": "",
    }


def test_pepper_does_not_leak_into_query_plans(spark, awkward_dir, capsys):
    privacy = PrivacyConfig(pseudonymize=True, pepper=PEPPER)
    events_df = build_events(Dataset(spark, awkward_dir).raws(), privacy)
    events_df.collect()
    events_df.explain("extended")
    assert PEPPER not in capsys.readouterr().out + repr(privacy)


def test_refresh_reassigns_corrected_row_and_is_idempotent(spark, warehouse):
    first_batch = [
        {"id": 1},
        {"id": 2, "insumo_codigo": "SWAB"},
        {"id": 3, "insumo_codigo": "TAPE"},
    ]
    second_batch = [
        {
            "id": 1,
            "insumo_codigo": "SWAB",
            "updated_at": hour(2),
            "_ingested_at": hour(3),
        },
        {"id": 3, "cantidad": 99, "updated_at": hour(-1), "_ingested_at": hour(3)},
        {"id": 4, "insumo_codigo": "MASK", "_ingested_at": hour(3)},
    ]
    for records in (first_batch, second_batch):
        warehouse.raw(DELIVERIES).append(make_df(spark, DELIVERIES.raw_schema, records))
        assert refresh_from_raw(warehouse) and not refresh_from_raw(warehouse)
    assert sorted(
        collect_rows(
            get_totals_table(warehouse).read(), "insumo_codigo", "qty_entrega", "action"
        )
    ) == [
        ("MASK", 1, "inserted"),
        ("SWAB", 2, "updated"),
        ("TAPE", 1, "unchanged"),
    ]


def test_refresh_handles_restored_rows_with_old_timestamps_and_compaction(
    spark, warehouse, tmp_path
):
    df = make_df(
        spark,
        DELIVERIES.raw_schema,
        [{"fecha": day(40), "cantidad": 5}, {"_ingested_at": hour(9)}],
    )
    raw_table = warehouse.raw(DELIVERIES)
    backups = BackupStore(spark, str(tmp_path / "vault"), DELIVERIES)
    backups.take_full(df)
    raw_table.append(df.filter("id = 2"))
    refresh_from_raw(warehouse)
    for operation in (
        lambda: backups.restore_month(raw_table, 202602),
        lambda: compact(raw_table),
    ):
        operation()
        assert refresh_from_raw(warehouse)
        assert sorted(
            collect_rows(get_totals_table(warehouse).read(), "periodo", "qty_entrega")
        ) == [(day(0), 1), (day(31), 5)]


def test_gap_mart_uses_hash_aggregate_for_events(spark, sample_dir):
    plan_above_union = get_physical_plan(
        build_gaps(build_events(Dataset(spark, sample_dir).raws()))
    ).partition("Union")[0]
    assert re.findall(r"\w+Aggregate|Sort\b", plan_above_union)[-1] == "HashAggregate"


def test_gap_report_partially_deduplicates_before_shuffle_and_prunes_columns(
    spark, sample_dir
):
    plan = get_physical_plan(gap_report(spark, sample_dir))
    assert "row_number(), 1, Partial" in plan
    assert not re.search("ReadSchema: .*(insumo_nombre|nro_|_batch_id)", plan)


def test_watermark_predicate_is_pushed_down(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    assert "GreaterThan(updated_at" in get_physical_plan(
        pending_rows(dataset.source(BILLING), BILLING, dataset.state())
    )
