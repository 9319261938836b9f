"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, product
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col

from supplytrace.marts.gaps import CAPTURE_STAGES
from supplytrace.models.anomalies import (
    INVOICE_KEY,
    billing_anomaly_scores,
    score_invoices,
)
from supplytrace.models.capture import item_capture_clusters, ward_capture_rates
from supplytrace.models.forecast import demand_forecast, forecast_demand
from supplytrace.models.risk import predict_unrecorded, unrecorded_delivery_risk
from supplytrace.operators.tables import union_with_table_name
from supplytrace.operators.versions import VERSION_ORDER
from supplytrace.schema import BILLING, CLINICAL, DELIVERIES
from supplytrace.sources.dataset import Dataset
from tests.building import day, make_df, hour
from tests.comparing import assert_same_rows, collect_rows, read_input_records

NEW_YEAR = day(0)


def moved(data_dir, stage):
    return [
        row for row in read_input_records(data_dir, stage.name) if row["cantidad"] > 0
    ]


def monthly(rows):
    totals = Counter()
    for row in rows:
        totals[row["insumo_codigo"], row["fecha"].replace(day=1)] += row["cantidad"]
    return totals


def test_forecast_covers_three_months_for_each_item_with_history(spark, data_dir):
    demand = monthly(moved(data_dir, DELIVERIES))
    item_months = product(
        {item for item, month in demand if month < NEW_YEAR}, (day(0), day(31), day(59))
    )
    results = collect_rows(demand_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in results],
        [(*key, float(demand[key])) for key in item_months],
    )
    assert all(0 <= forecast < math.inf for *_, forecast in results)


def test_forecast_beats_naive_baselines_without_data_leakage(spark, sample_dir):
    demand = monthly(moved(sample_dir, DELIVERIES))
    results = collect_rows(demand_forecast(spark, sample_dir))
    error = sum(abs(actual - forecast) for *_, actual, forecast in results)
    assert error < sum(
        abs(actual - float(demand[item, day(-31)])) for item, _, actual, _ in results
    )
    assert error < sum(actual for *_, actual, _ in results)

    train_df = (
        Dataset(spark, sample_dir).movements(DELIVERIES).filter(col("fecha") < NEW_YEAR)
    )
    train_only_results = collect_rows(
        forecast_demand(train_df, NEW_YEAR, 3), "insumo_codigo", "periodo", "forecast"
    )
    assert_same_rows(
        train_only_results,
        [(item, month, forecast) for item, month, _, forecast in results],
    )


def test_forecast_accounts_for_trend_and_month_length(spark):
    rows = [
        {"fecha": day(offset), "cantidad": round(1000 * 1.002**offset, 2)}
        for offset in range(-365, 90)
    ]
    for *_, actual, forecast in collect_rows(
        forecast_demand(make_df(spark, DELIVERIES.schema, rows), NEW_YEAR, 3)
    ):
        assert forecast == pytest.approx(actual, rel=0.01)


def test_forecast_uses_all_three_years_of_history(spark):
    def run_forecast(first_year_quantity):
        rows = [
            {
                "insumo_codigo": item,
                "fecha": date(year, month, 1),
                "cantidad": amount if year == 2023 else 100,
            }
            for item, amount in (
                ("GAUZE", first_year_quantity),
                ("SWAB", 200 - first_year_quantity),
            )
            for year, month in product((2023, 2024, 2025), range(1, 13))
        ]
        forecast_df = forecast_demand(
            make_df(spark, DELIVERIES.schema, rows), NEW_YEAR, 1
        )
        return dict(collect_rows(forecast_df, "insumo_codigo", "forecast"))

    balanced = run_forecast(100)
    imbalanced = run_forecast(190)
    assert (
        balanced["GAUZE"] == balanced["SWAB"]
        and imbalanced["GAUZE"] > imbalanced["SWAB"]
    )


def test_each_holdout_delivery_has_label_and_probability(spark, data_dir):
    clinical_keys = {
        (row["insumo_codigo"], row["cantidad"], row["fecha"])
        for row in moved(data_dir, CLINICAL)
    }

    def is_unrecorded(row):
        window_dates = [row["fecha"] + timedelta(days=lag) for lag in range(4)]
        return clinical_keys.isdisjoint(
            (row["insumo_codigo"], row["cantidad"], dt) for dt in window_dates
        )

    results = collect_rows(unrecorded_delivery_risk(spark, data_dir))
    holdout_rows = [
        row for row in moved(data_dir, DELIVERIES) if row["fecha"] >= NEW_YEAR
    ]
    assert_same_rows(
        [row[:2] for row in results],
        [(row["id"], is_unrecorded(row)) for row in holdout_rows],
    )
    assert all(0 <= risk <= 1 for *_, risk in results)


def test_risk_model_meets_holdout_auc_threshold_without_label_leakage(
    spark, sample_dir
):
    dataset = Dataset(spark, sample_dir)
    results = collect_rows(unrecorded_delivery_risk(spark, sample_dir))
    positives, negatives = (
        np.array([risk for _, label, risk in results if label == cls])
        for cls in (True, False)
    )
    roc_auc = (1 + np.sign(positives[:, None] - negatives).mean()) / 2
    assert roc_auc >= 0.8

    train_clinical_df = dataset.movements(CLINICAL).filter(col("fecha") < NEW_YEAR)
    predictions_df = predict_unrecorded(
        dataset.movements(DELIVERIES), train_clinical_df, NEW_YEAR
    )
    assert_same_rows(
        collect_rows(predictions_df, "entrega_id", "risk"),
        [(row_id, risk) for row_id, _, risk in results],
    )


def test_ward_rates_fit_as_well_as_coordinate_descent(spark, data_dir):
    deliveries = moved(data_dir, DELIVERIES)
    recorded = monthly(moved(data_dir, CLINICAL))
    delivered = monthly(deliveries)
    results = sorted(collect_rows(ward_capture_rates(spark, data_dir)))
    wards = sorted({row["sector_destino"] for row in deliveries})
    received = [
        monthly(row for row in deliveries if row["sector_destino"] == ward)
        for ward in wards
    ]
    expected_totals = [
        (ward, float(sums.total()), len(sums))
        for ward, sums in zip(wards, received, strict=True)
    ]
    assert [row[:3] for row in results] == expected_totals
    if not results:
        return

    shares = np.array(
        [
            [float(sums[key] / amount) for sums in received]
            for key, amount in delivered.items()
        ]
    )
    coverage = np.array(
        [min(float(recorded[key] / amount), 1) for key, amount in delivered.items()]
    )
    baseline = np.zeros(len(wards))
    rates = np.array([row[3] for row in results])
    for _, (ward, column) in product(range(300), enumerate(shares.T)):
        baseline[ward] = np.clip(
            baseline[ward]
            + column @ (coverage - shares @ baseline) / (column @ column),
            0,
            1,
        )
    assert rates.min() >= 0 and rates.max() <= 1
    assert ((shares @ rates - coverage) ** 2).sum() <= 1.0001 * (
        (shares @ baseline - coverage) ** 2
    ).sum() + 1e-6


def test_items_are_clustered_by_their_capped_ratios(spark, data_dir):
    totals = {stage: Counter() for stage in CAPTURE_STAGES}
    for stage, sums in totals.items():
        for row in moved(data_dir, stage):
            sums[row["insumo_codigo"]] += row["cantidad"]
    expected_ratios = [
        (
            item,
            *[
                min(float(totals[stage][item] / amount), 1.0)
                for stage in (CLINICAL, BILLING)
            ],
        )
        for item, amount in totals[DELIVERIES].items()
    ]
    results = collect_rows(item_capture_clusters(spark, data_dir))
    points = {row[1:3] for row in results}
    assert_same_rows([row[:3] for row in results], expected_ratios)
    assert len({row[1:] for row in results}) == len(points)
    assert {row[3] for row in results} == set(range(min(5, len(points))))


def test_clusters_explain_at_least_75_percent_of_variance(spark, sample_dir):
    results = np.array(
        collect_rows(
            item_capture_clusters(spark, sample_dir),
            "hc_ratio",
            "billing_ratio",
            "cluster",
        )
    )
    clusters = [results[results[:, 2] == label, :2] for label in range(5)]
    within_cluster_sse = sum(
        len(points) * points.var(axis=0).sum() for points in clusters
    )
    assert within_cluster_sse <= len(results) * results[:, :2].var(axis=0).sum() / 4
    assert (
        clusters[0][:, 0].mean() < clusters[2][:, 0].mean() < clusters[4][:, 0].mean()
    )


def test_each_invoice_is_ranked_once_by_anomaly_score(spark, data_dir):
    versions = sorted(
        read_input_records(data_dir, BILLING.raw_name), key=itemgetter(*VERSION_ORDER)
    )
    latest_invoice_by_id = {
        row["id"]: (row["nro_factura"], row["obra_social"]) for row in versions
    }
    line_counts = Counter(
        invoice for invoice in latest_invoice_by_id.values() if invoice[0]
    )
    results = sorted(
        collect_rows(
            billing_anomaly_scores(spark, data_dir),
            "position",
            "score",
            *INVOICE_KEY,
            "lines",
        )
    )
    assert_same_rows(
        [row[2:] for row in results],
        [(*invoice, count) for invoice, count in line_counts.items()],
    )
    assert [row[0] for row in results] == list(range(1, len(line_counts) + 1))
    assert all(
        math.inf > higher[1] >= lower[1] >= 0 for higher, lower in pairwise(results)
    )


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    normal = [
        {
            "id": n,
            "insumo_codigo": f"ITEM-{n % 4}",
            "obra_social": "AB"[n % 2],
            "nro_factura": str(n),
        }
        for n in range(400)
    ]
    overrides = {
        "rare_item": {"insumo_codigo": "ITEM-1"},
        "odd_quantity": {"cantidad": 500},
        "corrections": {},
        "undelivered": {"fecha": day(40)},
        "unrecorded": {"fecha": day(70)},
    }
    anomalies = [
        normal[0] | {"id": -n, "nro_factura": name} | fields
        for n, (name, fields) in enumerate(overrides.items(), 1)
    ]
    prior_versions = [
        anomalies[2] | {"cantidad": 5 + age, "updated_at": hour(-age)}
        for age in (1, 2, 3)
    ]
    records = {
        BILLING: normal + anomalies + prior_versions,
        DELIVERIES: [
            row for row in normal + anomalies if row["nro_factura"] != "undelivered"
        ],
        CLINICAL: [
            row for row in normal + anomalies if row["nro_factura"] != "unrecorded"
        ],
    }
    scores_df = score_invoices(
        union_with_table_name(
            {
                stage: make_df(spark, stage.raw_schema, rows)
                for stage, rows in records.items()
            }
        )
    )
    assert dict(
        collect_rows(scores_df.filter("position <= 5"), "nro_factura", "reason")
    ) == {name: name for name in overrides}
