"""Tests for streaming jobs under restarts, replayed micro-batches and out-of-order input."""

from functools import partial

import pytest
from pyspark.errors import PySparkException

from supplytrace.functions.dates import MICROSECOND
from supplytrace.operators.tables import union_with_table_name
from supplytrace.schema import (
    BILLING,
    CLINICAL,
    DELIVERIES,
    STOCK,
    BIGINT,
    build_schema,
)
from supplytrace.sources.table import RAW_MONTH
from supplytrace.streaming.gaps import StreamingGapMart
from supplytrace.streaming.monitors import (
    PENDING_SCHEMA,
    ChangeActivityMonitor,
    UnrecordedDeliveryMonitor,
)
from supplytrace.streaming.raw import (
    LatestVersionTracker,
    VersionDeduplicator,
    RawLoader,
)
from supplytrace.streaming.runtime import MicroBatchLog
from supplytrace.streaming.stock import StockChangeFeed
from tests.building import day, make_df, hour
from tests.comparing import collect_rows


class FileStreamSource:
    """An input directory for one table's Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def receive(self, *records):
        make_df(self._spark, self._schema, records).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)


def crash_before_checkpoint(monkeypatch, start_query):
    """Run a query that fails between writing and checkpointing a micro-batch, so Spark replays it on restart."""
    original_add = MicroBatchLog.add

    def add_then_fail(log, batch_df, batch_id):
        original_add(log, batch_df, batch_id)
        raise OSError("made to crash")

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made to crash"
    ):
        patch.setattr(MicroBatchLog, "add", add_then_fail)
        start_query().awaitTermination()


def test_archived_batches_load_into_raw_exactly_once_across_restarts(
    spark, warehouse, tmp_path
):
    def run_loader():
        loader = RawLoader(spark, str(tmp_path / "job"), CLINICAL)
        loader.start(warehouse.archive(CLINICAL).stream()).awaitTermination()
        return sorted(collect_rows(loader.read(), "id", RAW_MONTH))

    assert run_loader() == []
    warehouse.archive(CLINICAL).write_batches(
        make_df(spark, CLINICAL.raw_schema, [{"id": 1, "_batch_id": "a"}] * 2)
    )
    assert run_loader() == [(1, 202601)] * 2
    warehouse.archive(CLINICAL).write_batches(
        make_df(spark, CLINICAL.raw_schema, [{"id": 2, "fecha": day(-400)}])
    )
    assert run_loader() == run_loader() == [(1, 202601), (1, 202601), (2, 202411)]


def test_older_version_does_not_overwrite_newer_version(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path / "in", DELIVERIES.raw_schema)
    make_job = partial(LatestVersionTracker, spark, str(tmp_path / "job"), DELIVERIES)
    source.receive(
        {"id": 1, "cantidad": 2, "updated_at": hour(5)},
        {"id": 2, "updated_at": hour(-90_000)},
    )
    crash_before_checkpoint(monkeypatch, lambda: make_job().start(source.stream))
    source.receive(
        {"id": 1, "cantidad": 3, "_ingested_at": hour(9)}, {"id": 2, "cantidad": 4}
    )
    make_job().start(source.stream).awaitTermination()
    assert sorted(collect_rows(make_job().read(), "id", "cantidad")) == [(1, 2), (2, 4)]


def test_version_is_emitted_once_when_micro_batch_is_replayed(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "in", BILLING.raw_schema)
    make_job = partial(VersionDeduplicator, spark, str(tmp_path / "job"), BILLING)
    source.receive({"id": 1}, {"id": 1})
    crash_before_checkpoint(monkeypatch, lambda: make_job().start(source.stream))
    source.receive({"id": 1, "_ingested_at": hour(90_000)}, {"id": 1, "cantidad": 7})
    make_job().start(source.stream).awaitTermination()
    assert sorted(collect_rows(make_job().read(), "id", "cantidad")) == [(1, 1), (1, 7)]


def test_change_is_counted_once_in_its_window_regardless_of_lateness(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "in", BILLING.raw_schema)
    make_job = partial(ChangeActivityMonitor, spark, str(tmp_path / "job"))
    source.receive(
        {"id": 1, "updated_at": hour(9)}, {"id": 2, "updated_at": hour(9 + 24 * 400)}
    )
    crash_before_checkpoint(
        monkeypatch, lambda: make_job().start({BILLING: source.stream})
    )
    source.receive(
        {"id": 1, "updated_at": hour(9)},
        {"id": 3, "updated_at": hour(33) - MICROSECOND},
    )
    make_job().start({BILLING: source.stream}).awaitTermination()
    windows = sorted(
        collect_rows(make_job().read(), "window_start", "changes", "backdated")
    )
    assert windows == [(hour(9), 2, 0), (hour(9 + 24 * 400), 1, 1)]


def test_streaming_gap_mart_applies_each_micro_batch_fully_and_idempotently(
    spark, tmp_path
):
    batches = [
        ([{"id": 1}, {"id": 2, "cantidad": 5}], {"GAUZE": 6}),
        (
            [{"id": 1, "insumo_codigo": "SWAB", "updated_at": hour(2)}],
            {"GAUZE": 5, "SWAB": 1},
        ),
        ([{"id": 1, "cantidad": 9, "updated_at": hour(1)}], {"GAUZE": 5, "SWAB": 1}),
        ([{"id": 2, "insumo_codigo": "SWAB", "_ingested_at": hour(7)}], {"SWAB": 2}),
    ]
    for batch_id, (records, expected_quantities) in enumerate(batches):
        mart = StreamingGapMart(spark, str(tmp_path), merge_every=1)
        for _ in range(1 + batch_id % 2):
            mart.apply(
                union_with_table_name(
                    {DELIVERIES: make_df(spark, DELIVERIES.raw_schema, records)}
                ),
                batch_id,
            )
        assert (
            dict(collect_rows(mart.read(), "insumo_codigo", "qty_entrega"))
            == expected_quantities
        )


def test_compaction_limits_directory_count_for_long_running_stream(spark, tmp_path):
    log = MicroBatchLog(
        spark,
        str(tmp_path),
        build_schema(id=BIGINT),
        lambda df: df.selectExpr("sum(id) AS id"),
        2,
    )
    for batch_id in range(9):
        log.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_rows(log.read()) == [(36,)]
    assert len(list(tmp_path.glob("*/v*"))) == 5


def test_append_only_log_is_compacted_without_rewriting_oldest_rows(spark, tmp_path):
    log = MicroBatchLog(spark, str(tmp_path), build_schema(id=BIGINT), merge_every=1)
    for batch_id in range(14):
        log.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(collect_rows(log.read())) == [(batch_id,) for batch_id in range(14)]
    assert sorted(int(path.name[1:11]) for path in tmp_path.glob("*/v*")) == [
        7,
        11,
        12,
        13,
        13,
    ]


def test_stock_change_feed_persists_state_across_micro_batches(spark, tmp_path):
    batches = [
        [(0, "free"), (1, "free")],
        [(2, None), (3, "")],
        [(3, ""), (4, "")],
        [(5, "free")],
    ]
    for batch_id in (0, 1, 1, 2, 3):
        records = [
            {"id": 1, "captured_at": hour(offset), "estado": state}
            for offset, state in batches[batch_id]
        ]
        StockChangeFeed(spark, str(tmp_path)).apply(
            make_df(spark, STOCK.schema, records), batch_id
        )
    changes_df = StockChangeFeed(spark, str(tmp_path)).read()
    assert sorted(
        collect_rows(changes_df, "changed_at", "old_estado", "new_estado", "old_since")
    ) == [
        (hour(2), "free", None, hour(0)),
        (hour(3), None, "", hour(2)),
        (hour(5), "", "free", hour(3)),
    ]


@pytest.mark.parametrize("ahead", [DELIVERIES, CLINICAL], ids=str)
def test_alerts_are_independent_of_stream_arrival_order(spark, tmp_path, ahead):
    hours = {DELIVERIES: [0, 200, 400, 600], CLINICAL: [72, 176, 473, 500]}

    def make_batch(stage):
        records = {stage: [{"updated_at": hour(offset)} for offset in hours[stage]]}
        df = union_with_table_name(
            {
                table: make_df(spark, table.schema, records.get(table, []))
                for table in hours
            }
        )
        return df.select(*PENDING_SCHEMA.names)

    monitor = UnrecordedDeliveryMonitor(spark, str(tmp_path))
    leading_stage, lagging_stage = sorted(hours, key=lambda stage: stage is not ahead)
    for batch_id, stage in ((0, leading_stage), (1, lagging_stage), (1, lagging_stage)):
        monitor.apply(make_batch(stage), batch_id)
    assert collect_rows(monitor.read(), "entrega_id", "due_at") == [(3, hour(472))]

    monitor.close()
    monitor.close()
    assert sorted(collect_rows(monitor.read(), "entrega_id")) == [(3,), (4,)]
    with pytest.raises(RuntimeError, match="closed"):
        monitor.apply(make_batch(leading_stage), 2)
