"""Tests for approximate aggregations and sampling against exact results computed in plain Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest

from supplytrace.analytics.patients import approx_distinct_patients
from supplytrace.analytics.volumes import (
    approx_heavy_items,
    audit_sample,
    find_most_frequent_items,
    stratified_sample,
)
from supplytrace.functions.dates import utc
from supplytrace.history.batches import DELAY_QUANTILES, approx_load_delay_quantiles
from supplytrace.operators.tables import union_with_table_name
from supplytrace.schema import CLINICAL, DELIVERIES, STAGES
from supplytrace.sources.dataset import Dataset
from tests.comparing import (
    assert_same_rows,
    collect_records,
    collect_rows,
    read_input_records,
)


def group_by_table_and_month(data_dir, select_version):
    """Pick one version per id with `select_version` and group the resulting rows by table and month."""
    groups = defaultdict(list)
    for stage in STAGES:
        versions_by_id = defaultdict(list)
        for row in read_input_records(data_dir, stage.raw_name):
            versions_by_id[row["id"]].append(row)
        for row in map(select_version, versions_by_id.values()):
            groups[stage.name, row["fecha"].replace(day=1)].append(row)
    return groups


def test_distinct_patient_counts_are_within_five_percent(spark, data_dir):
    family_by_code = {
        item["codigo"]: item["familia"]
        for item in read_input_records(data_dir, "insumos")
    }
    charts_by_group = defaultdict(list)
    for row in read_input_records(data_dir, CLINICAL.name):
        if row["nro_historia"] and row["insumo_codigo"] in family_by_code:
            for month in (row["fecha"].replace(day=1), None):
                charts_by_group[family_by_code[row["insumo_codigo"]], month].append(
                    row["nro_historia"]
                )
    actual = collect_rows(approx_distinct_patients(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*group, len(charts)) for group, charts in charts_by_group.items()],
    )
    for family, month, _, patient_count in actual:
        assert patient_count == pytest.approx(
            len(set(charts_by_group[family, month])), rel=0.05, abs=2
        )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = group_by_table_and_month(
        data_dir, partial(min, key=lambda row: row["_ingested_at"])
    )
    actual = collect_rows(approx_load_delay_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*group, len(rows)) for group, rows in groups.items()],
    )
    for table, month, count, max_delay, *quantiles in actual:
        delays = [
            row["_ingested_at"] - utc(*row["fecha"].timetuple()[:3])
            for row in groups[table, month]
        ]
        delay_hours = sorted(delay / timedelta(hours=1) for delay in delays)
        assert max_delay == pytest.approx(delay_hours[-1])
        for probability, estimate in zip(
            DELAY_QUANTILES.values(), quantiles, strict=True
        ):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert (
                delay_hours[min_rank - 1] - 1e-6
                <= estimate
                <= delay_hours[max_rank - 1] + 1e-6
            )


def assert_heavy_hitters(actual, exact_counts, top_k):
    total_rows = exact_counts.total()
    tolerance = 0.0005 * exact_counts.total()
    ranked = sorted(
        actual, key=lambda row: (-row["estimated_rows"], row["insumo_codigo"])
    )
    assert [row["position"] for row in ranked] == list(
        range(1, min(top_k, len(exact_counts)) + 1)
    )
    omitted_codes = exact_counts.keys() - {row["insumo_codigo"] for row in actual}
    for row in actual:
        assert (
            row["table_rows"] == total_rows
            and abs(row["estimated_rows"] - exact_counts[row["insumo_codigo"]])
            <= tolerance
        )
        assert (
            max(map(exact_counts.get, omitted_codes), default=0)
            <= exact_counts[row["insumo_codigo"]] + 2 * tolerance
        )


def test_heavy_hitters_match_most_frequent_items(spark, data_dir):
    actual = collect_records(approx_heavy_items(spark, data_dir))
    for stage in STAGES:
        exact_counts = Counter(
            row["insumo_codigo"] for row in read_input_records(data_dir, stage.raw_name)
        )
        assert_heavy_hitters(
            [row for row in actual if row["table_name"] == stage.name], exact_counts, 20
        )


@pytest.mark.slow
def test_heavy_hitters_are_accurate_on_long_tail_distribution(spark):
    ids_df = spark.range(300_000, numPartitions=3)
    tables = {
        "long tail": ids_df.selectExpr(
            "string(if(id % 3 = 0, int(sqrt(id % 5000)), id)) AS insumo_codigo"
        ),
        "even": ids_df.selectExpr("string(id) AS insumo_codigo"),
    }
    actual = collect_records(
        find_most_frequent_items(union_with_table_name(tables), 20)
    )
    for name, df in tables.items():
        exact_counts = Counter(code for (code,) in collect_rows(df))
        assert_heavy_hitters(
            [row for row in actual if row["table_name"] == name], exact_counts, 20
        )


def test_audit_sample_draws_current_rows_uniformly_from_each_stratum(spark, data_dir):
    strata = group_by_table_and_month(
        data_dir, partial(max, key=lambda row: (row["updated_at"], row["_ingested_at"]))
    )
    samples, centered_ranks = defaultdict(list), []
    for table, month, *row in sorted(collect_rows(audit_sample(spark, data_dir))):
        samples[table, month].append(row)
    assert samples.keys() == strata.keys()
    for stratum, rows in samples.items():
        population = sorted(
            [row["id"], row["insumo_codigo"], row["cantidad"]]
            for row in strata[stratum]
        )
        ranks = [population.index(row[1:4]) for row in rows]
        assert ranks == sorted(set(ranks)) and [row[0] for row in rows] == list(
            range(1, min(25, len(population)) + 1)
        )
        assert {tuple(row[4:]) for row in rows} == {
            (len(population), len(population) / len(rows))
        }
        centered_ranks += [(rank + 0.5) / len(population) - 0.5 for rank in ranks]
    assert abs(sum(centered_ranks)) <= 1.5 * math.sqrt(len(centered_ranks))


def test_audit_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    current_df = Dataset(spark, awkward_dir).current(DELIVERIES)
    sample = sorted(collect_rows(stratified_sample(current_df, 5, seed=1)))
    assert (
        sorted(collect_rows(stratified_sample(current_df.repartition(5), 5, seed=1)))
        == sample
    )
    assert sorted(collect_rows(stratified_sample(current_df, 5, seed=2))) != sample
