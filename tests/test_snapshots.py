"""Tests for snapshot ingestion: change history, full snapshots, retention and merges."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from supplytrace.ingest.merge import merge_snapshot
from supplytrace.ingest.snapshots import (
    append_changes,
    read_change_history,
    load_snapshots,
    apply_retention_policy,
)
from supplytrace.recovery.audits import audit_archive
from supplytrace.schema import BILLING, STOCK
from tests.building import inject_task_failure, make_df, hour
from tests.comparing import assert_same_rows, collect_rows


def captures(spark, *records):
    return make_df(
        spark,
        STOCK.schema,
        [{"id": 1, "captured_at": hour(offset)} | values for offset, values in records],
    )


def test_appends_only_changed_rows_including_reverts(spark, warehouse):
    original = {"sector": "A", "asignado_a": None}
    changed = {"sector": None, "asignado_a": "A"}
    append_changes(
        warehouse,
        STOCK,
        captures(spark, (0, original), (0, original), (1, original), (2, changed)),
    )
    append_changes(warehouse, STOCK, captures(spark, (3, changed), (4, original)))
    history_df = read_change_history(warehouse, STOCK)
    assert_same_rows(
        collect_rows(warehouse.archive(STOCK.changes).read()),
        collect_rows(warehouse.raw(STOCK.changes).read()),
    )
    assert sorted(collect_rows(history_df, "version", "captured_at")) == [
        (1, hour(0)),
        (2, hour(2)),
        (3, hour(4)),
    ]


def test_append_changes_is_idempotent(spark, warehouse):
    snapshots_df = captures(spark, (0, {"estado": None}), (1, {"estado": ""}))
    append_changes(warehouse, STOCK, snapshots_df)
    append_changes(warehouse, STOCK, snapshots_df)
    assert read_change_history(warehouse, STOCK).count() == 2


def test_each_snapshot_is_appended_as_separate_batch(spark, warehouse):
    load_snapshots(warehouse, STOCK, captures(spark, (0, {}), (0, {}), (1, {})))
    load_snapshots(warehouse, STOCK, captures(spark, (2, {})))
    raw_df = warehouse.raw(STOCK).read()
    assert sorted(Counter(collect_rows(raw_df, "_batch_id")).values()) == [1, 1, 2]
    assert (
        collect_rows(audit_archive(warehouse.archive(STOCK), raw_df), "status")
        == [("ok",)] * 3
    )
    assert_same_rows(
        collect_rows(warehouse.archive(STOCK).read()), collect_rows(raw_df)
    )


def test_retention_policy_writes_all_rows_of_retained_snapshots_only(spark, warehouse):
    snapshots_df = captures(
        spark, *[(offset, {}) for offset in (-900, -800, -100, -1, 1, 2, 2, 30, 50)]
    )
    target = warehouse.table("kept")
    plan_df = apply_retention_policy(
        snapshots_df,
        target,
        STOCK.cursor,
        {"daily": ("day", 3), "monthly": ("month", 2)},
    )
    assert sorted(collect_rows(target.read(), "captured_at")) == [
        (hour(offset),) for offset in (-1, 2, 2, 30, 50)
    ]
    assert set(collect_rows(plan_df.filter("kept"), "captured_at")) == set(
        collect_rows(target.read(), "captured_at")
    )


def test_merge_is_atomic_and_rerun_leaves_values_unchanged(spark, warehouse):
    target = warehouse.table("current")
    target.publish(make_df(spark, BILLING.schema, [{"id": 1}, {"id": 2}, {"id": 3}]))
    snapshot_df = make_df(
        spark, BILLING.schema, [{"id": 2}, {"id": 3, "updated_at": hour(-5)}, {"id": 4}]
    ).coalesce(1)
    with pytest.raises(PySparkException):
        merge_snapshot(target, BILLING, inject_task_failure(snapshot_df, "id = 4"))
    assert target.read().count() == 3

    merge_snapshot(target, BILLING, snapshot_df)
    merged_rows = collect_rows(target.read(), *BILLING.columns)
    actions = dict(collect_rows(target.read(), "id", "action"))
    assert actions == {
        1: "deleted_at_source",
        2: "unchanged",
        3: "updated",
        4: "inserted",
    }
    merge_snapshot(target, BILLING, snapshot_df)
    assert_same_rows(collect_rows(target.read(), *BILLING.columns), merged_rows)
