"""Tests for one-to-one matching of deliveries to clinical records against a sequential greedy reference."""

from collections import defaultdict
from decimal import Decimal
from random import Random

import pytest

from supplytrace.analytics.tracing import delivery_record_matching, match_records
from supplytrace.schema import CLINICAL, DELIVERIES
from tests.building import day, make_df
from tests.comparing import assert_same_rows, collect_rows, read_input_records


def match_sequentially(deliveries, records, max_lag_days):
    def sort_positive_rows(rows):
        return sorted(
            (row for row in rows if row["cantidad"] > 0),
            key=lambda row: (row["fecha"], row["id"]),
        )

    unmatched_records = defaultdict(list)
    for record in sort_positive_rows(records):
        unmatched_records[record["insumo_codigo"], record["cantidad"]].append(record)
    for delivery in sort_positive_rows(deliveries):
        candidates = unmatched_records[delivery["insumo_codigo"], delivery["cantidad"]]
        lags = (
            ((record["fecha"] - delivery["fecha"]).days, index)
            for index, record in enumerate(candidates)
        )
        lag, index = next(
            ((lag, index) for lag, index in lags if 0 <= lag <= max_lag_days),
            (None, None),
        )
        matched_id = None if index is None else candidates.pop(index)["id"]
        yield delivery["id"], delivery["insumo_codigo"], delivery["fecha"], delivery[
            "cantidad"
        ], matched_id, lag


def test_matching_job_equals_sequential_reference(spark, data_dir):
    expected = match_sequentially(
        read_input_records(data_dir, DELIVERIES.name),
        read_input_records(data_dir, CLINICAL.name),
        3,
    )
    assert_same_rows(collect_rows(delivery_record_matching(spark, data_dir)), expected)


@pytest.mark.parametrize("days", [0, 5])
def test_single_hot_key_is_matched_across_blocks(large_spark, days):
    rng = Random(days)
    hot_key = {"insumo_codigo": "HOT", "cantidad": Decimal("1.00")}
    deliveries, records = (
        [
            hot_key | {"id": row_id, "fecha": day(int(rng.triangular(0, 60, peak_day)))}
            for row_id in range(900)
        ]
        for peak_day in (20, 35)
    )
    result_df = match_records(
        make_df(large_spark, DELIVERIES.schema, deliveries),
        make_df(large_spark, CLINICAL.schema, records),
        days,
    )
    assert_same_rows(
        collect_rows(result_df), match_sequentially(deliveries, records, days)
    )
