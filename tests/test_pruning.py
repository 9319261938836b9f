"""Test that pruning keeps the cost of processing a few ids roughly independent of history size."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from supplytrace.marts.refresh import compute_adjustments
from supplytrace.operators.pruning import (
    MAX_PUSHDOWN_RANGES,
    compute_covering_ranges,
    apply_bloom_filter,
)
from supplytrace.schema import DELIVERIES
from supplytrace.session import create_small_df
from supplytrace.streaming.gaps import ID_LOOKUP_LAYOUT, VERSIONS_SCHEMA
from supplytrace.streaming.runtime import MicroBatchLog
from tests.building import make_df, hour
from tests.comparing import collect_records, collect_rows, sum_plan_metric


@pytest.mark.parametrize("count", [0, 1, 100, 20_000])
def test_ranges_cover_all_ids_within_pushdown_limit(spark, count):
    rng = Random(count)
    ids = [
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(rng.choice((20, 40, 62))) for _ in range(count)),
    ][:count]
    ranges = compute_covering_ranges(
        create_small_df(spark, [(row_id,) for row_id in ids], "id long"), "id"
    )
    assert len(ranges) <= min(count, MAX_PUSHDOWN_RANGES)
    assert all(any(low <= row_id <= high for low, high in ranges) for row_id in ids)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10).selectExpr("int(id) AS id")
    matched_ids = {
        key
        for (key,) in collect_rows(
            apply_bloom_filter(spark.range(100_000), keys_df, ["id"])
        )
    }
    assert set(range(0, 100_000, 10)) <= matched_ids and len(matched_ids) < 10_100


def test_scanned_and_shuffled_rows_stay_bounded_as_history_grows(large_spark, tmp_path):
    template_df = make_df(
        large_spark, VERSIONS_SCHEMA, [{"table_name": DELIVERIES.name}]
    ).drop("id")
    updates_df = template_df.selectExpr(
        "explode(array(5L, 700L, 41000L, 99000L)) AS id", "*"
    ).withColumns({"cantidad": lit(3.0), "updated_at": lit(hour(1))})
    metrics = []
    for size in (100_000, 1_000_000):
        log = MicroBatchLog(
            large_spark,
            str(tmp_path / str(size)),
            VERSIONS_SCHEMA,
            layout=ID_LOOKUP_LAYOUT,
        )
        constants = {
            name: lit(value) for name, value in collect_records(template_df)[0].items()
        }
        log.add(large_spark.range(size).repartition(2, "id").withColumns(constants), 0)
        adjustments_df = compute_adjustments(log.entries(), updates_df)
        assert [(row.qty_entrega, row.events) for row in adjustments_df.collect()] == [
            (8, 0)
        ]
        metrics.append(
            (
                sum_plan_metric(adjustments_df, "Scan parquet", "numOutputRows"),
                sum_plan_metric(adjustments_df, "Exchange"),
            )
        )
    assert all(
        0 < scanned <= 8_000 and shuffled <= 30 for scanned, shuffled in metrics
    ), metrics
