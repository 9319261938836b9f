"""Tests for incremental table loads: watermarks, write ordering and failure recovery."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit

from supplytrace.functions.dates import EPOCH, MICROSECOND, utc
from supplytrace.ingest.backfill import load_export, get_quarantine_table
from supplytrace.ingest.incremental import (
    LIVE_LOAD_OPTIONS,
    LoadOptions,
    catch_up,
    ingest_table,
    ingest_tables,
)
from supplytrace.ingest.outcomes import audit_loads
from supplytrace.ingest.retries import RetryPolicy
from supplytrace.ingest.row_counts import source_row_counts
from supplytrace.ingest.watermarks import rewind, get_watermarks
from supplytrace.operators.versions import latest_version
from supplytrace.schema import BILLING, DELIVERIES, STAGES
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import RAW_MONTH
from supplytrace.sources.warehouse import Warehouse
from tests.building import crash, inject_task_failure, make_df, hour
from tests.comparing import (
    assert_files_sorted,
    assert_same_rows,
    list_parquet_files,
    collect_rows,
    read_input_records,
)

NO_RETRY_DELAY_OPTIONS = replace(
    LIVE_LOAD_OPTIONS, retries=RetryPolicy(attempts=5, pause=timedelta(0))
)


@pytest.fixture
def source(spark):
    """Return a factory for delivery DataFrames with ids starting at 1 and `updated_at` set to the given hours."""
    return lambda *hours: make_df(
        spark, DELIVERIES.schema, [{"updated_at": hour(offset)} for offset in hours]
    ).coalesce(1)


def get_stored_ids(warehouse):
    return sorted(
        row_id for (row_id,) in collect_rows(warehouse.raw(DELIVERIES).read(), "id")
    )


def get_delivery_watermark(warehouse):
    return get_watermarks(warehouse.state.read(), [DELIVERIES])[DELIVERIES]


def test_load_writes_archive_raw_table_and_state(warehouse, source):
    load = ingest_table(warehouse, DELIVERIES, source(3, 1, 2, 1))
    ingested_at = load.batch.ingested_at
    batch_id = load.batch.id
    batch_dir = f"{warehouse.root}/archive/source/entregas_farmacia/{ingested_at:%Y/%m}/{ingested_at:%Y-%m-%d}_{batch_id}"
    assert_files_sorted(batch_dir, "updated_at", "id")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_parquet_files(batch_dir)
    } == {"ZSTD"}
    ingest_metadata = collect_rows(
        warehouse.raw(DELIVERIES).scan(), "_ingested_at", "_batch_id", RAW_MONTH
    )
    assert ingest_metadata == [(ingested_at, batch_id, 202601)] * 4
    assert collect_rows(warehouse.state.read()) == [
        ("entregas_farmacia", hour(3), batch_id, ingested_at, 4)
    ]


def test_loads_only_rows_strictly_after_watermark(warehouse, source):
    ingest_table(warehouse, DELIVERIES, source(5))
    assert ingest_table(warehouse, DELIVERIES, source(5, 5, 4, 6)).rows == 1
    assert get_stored_ids(warehouse) == [1, 4]


def test_empty_delta_writes_nothing(spark, warehouse):
    load = ingest_table(
        warehouse,
        DELIVERIES,
        make_df(spark, DELIVERIES.schema, [{"updated_at": EPOCH}]),
    )
    assert load.batch is None and load.watermark == EPOCH
    assert not Path(warehouse.root).exists()


def test_load_treats_naive_timestamps_as_utc_and_conforms_schema(warehouse, source):
    nonconforming_df = source(7).withColumns(
        {
            "updated_at": col("updated_at").cast("timestamp_ntz"),
            "id": col("id").cast("int"),
            "spare": lit(0),
        }
    )
    assert ingest_table(warehouse, DELIVERIES, nonconforming_df).watermark == hour(7)
    assert (
        pq.read_schema(list_parquet_files(warehouse.archive(DELIVERIES).path)[0]).names
        == DELIVERIES.raw_schema.names
    )


@pytest.mark.parametrize(
    ("step", "ids"),
    [
        ("supplytrace.sources.table.StoredTable.append", [1]),
        ("supplytrace.ingest.incremental.commit_load", [1, 1]),
    ],
)
def test_rerun_after_crash_is_idempotent_after_deduplication(
    spark, warehouse, source, monkeypatch, step, ids
):
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(step, crash)
        ingest_table(warehouse, DELIVERIES, source(1))
    assert get_delivery_watermark(warehouse) == EPOCH

    ingest_table(Warehouse(spark, warehouse.root), DELIVERIES, source(1))
    assert (
        get_stored_ids(warehouse) == ids
        and latest_version(warehouse.raw(DELIVERIES).read()).count() == 1
    )
    assert (
        len(set(collect_rows(warehouse.archive(DELIVERIES).read(), "_batch_id"))) == 2
    )
    assert warehouse.state.read().count() == 1


def test_rewinding_watermark_reloads_rows(warehouse, source):
    ingest_table(warehouse, DELIVERIES, source(1, 2, 3))
    rewind(warehouse, DELIVERIES, hour(1))
    assert ingest_table(warehouse, DELIVERIES, source(1, 2, 3)).rows == 2
    with pytest.raises(ValueError, match="skip rows"):
        rewind(warehouse, DELIVERIES, hour(4))


def test_batch_timestamp_is_monotonic_despite_clock_skew(spark, warehouse, source):
    future_timestamp = utc(2200, 1, 1)
    warehouse.raw(DELIVERIES).append(
        make_df(spark, DELIVERIES.raw_schema, [{"_ingested_at": future_timestamp}])
    )
    assert (
        ingest_table(warehouse, DELIVERIES, source(0)).batch.ingested_at
        > future_timestamp
    )


def test_empty_load_does_not_read_raw_files(warehouse, source):
    ingest_table(warehouse, DELIVERIES, source(0))
    for path in list_parquet_files(warehouse.raw(DELIVERIES).path):
        path.write_bytes(b"deliberately unreadable")
    assert ingest_table(warehouse, DELIVERIES, source(0)).batch is None


def test_lookback_loads_late_arriving_row_without_lowering_watermark(warehouse, source):
    ingest_table(warehouse, DELIVERIES, source(10))
    load = ingest_table(
        warehouse, DELIVERIES, source(7, 8, 9), LoadOptions(lookback=timedelta(hours=2))
    )
    assert get_stored_ids(warehouse) == [1, 3]
    assert load.watermark == get_delivery_watermark(warehouse) == hour(10)


def test_changes_within_settle_window_are_deferred(spark, warehouse):
    now = datetime.now(timezone.utc)
    source_df = make_df(
        spark,
        DELIVERIES.schema,
        [{"updated_at": now - timedelta(days=2)}, {"updated_at": now}],
    )
    assert (
        ingest_table(
            warehouse, DELIVERIES, source_df, LoadOptions(settle=timedelta(days=1))
        ).rows
        == 1
    )
    assert get_delivery_watermark(warehouse) == now - timedelta(days=2)


def test_catch_up_resumes_from_stored_watermark(spark, warehouse, source):
    source_df = source(0, 9, 9, 10, 500)
    options = LoadOptions(span=timedelta(hours=10))
    assert next(catch_up(warehouse, DELIVERIES, source_df, options)).rows == 3
    resumed_loads = catch_up(
        Warehouse(spark, warehouse.root), DELIVERIES, source_df, options
    )
    assert [load.watermark for load in resumed_loads] == [hour(10), hour(500)]
    assert get_stored_ids(warehouse) == [1, 2, 3, 4, 5]


def test_dropped_connection_is_retried_and_leaves_no_partial_batch(warehouse, source):
    source_reads = iter([inject_task_failure(source(1, 2), "id = 2")])
    load = ingest_table(
        warehouse,
        DELIVERIES,
        lambda: next(source_reads, source(1, 2)),
        NO_RETRY_DELAY_OPTIONS,
    )
    assert (load.attempts, load.rows) == (2, 2)
    assert warehouse.archive(DELIVERIES).read().count() == 2


def test_row_committed_during_extract_is_not_skipped(warehouse, source):
    source_reads = iter([source(5)])
    load = ingest_table(
        warehouse,
        DELIVERIES,
        lambda: next(source_reads, source(5, 4)),
        NO_RETRY_DELAY_OPTIONS,
    )
    assert load.attempts == 2 and get_stored_ids(warehouse) == [1, 2]


def test_row_updated_during_extract_is_deferred(warehouse, source):
    source_reads = iter([source(4, 5)])
    load = ingest_table(
        warehouse,
        DELIVERIES,
        lambda: next(source_reads, source(6, 5)),
        NO_RETRY_DELAY_OPTIONS,
    )
    assert (load.attempts, load.watermark) == (1, hour(5))


def test_load_audit_counts_missed_rows(warehouse, source):
    load = ingest_table(warehouse, DELIVERIES, source(5))
    assert collect_rows(
        audit_loads(warehouse, {DELIVERIES: source(5, 4, 6)}, [load]), "rows_missed"
    ) == [(1,)]


def test_retries_are_bounded_and_schema_errors_are_not_retried(
    warehouse, source, caplog
):
    def refuse_connection():
        raise ConnectionRefusedError

    with pytest.raises(ConnectionRefusedError):
        ingest_table(warehouse, DELIVERIES, refuse_connection, NO_RETRY_DELAY_OPTIONS)
    with pytest.raises(AnalysisException):
        ingest_table(
            warehouse,
            DELIVERIES,
            source(1).drop("updated_at", "unidad"),
            NO_RETRY_DELAY_OPTIONS,
        )
    assert caplog.text.count("Attempt") == NO_RETRY_DELAY_OPTIONS.retries.attempts - 1
    assert get_delivery_watermark(warehouse) == EPOCH


def test_failed_table_does_not_roll_back_other_tables(spark, warehouse, source):
    failing_df = inject_task_failure(
        make_df(spark, BILLING.schema, [{}]).coalesce(1), "id = 1"
    )
    with pytest.raises(PySparkException):
        ingest_tables(warehouse, {BILLING: failing_df, DELIVERIES: source(1)})
    assert collect_rows(warehouse.state.read(), "table_name") == [
        ("entregas_farmacia",)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"settle": -MICROSECOND},
        {"lookback": -MICROSECOND},
        {"span": timedelta(0)},
        {"span": MICROSECOND, "lookback": MICROSECOND},
    ],
)
def test_invalid_load_options_are_rejected(options):
    with pytest.raises(ValueError):
        LoadOptions(**options)


def test_retry_policy_requires_at_least_one_attempt():
    with pytest.raises(ValueError):
        RetryPolicy(attempts=0)


def test_source_row_counts_share_one_timestamp(spark, data_dir):
    counts = collect_rows(source_row_counts(spark, data_dir))
    (captured_at,) = {row[0] for row in counts}
    assert_same_rows(
        counts,
        [
            (captured_at, stage.name, len(read_input_records(data_dir, stage.name)))
            for stage in STAGES
        ],
    )


def test_backfill_loads_or_quarantines_every_row(spark, warehouse, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    loaded_count, rejected_count = load_export(
        warehouse, dataset.export(), dataset.catalog()
    )
    assert loaded_count + rejected_count == dataset.export().count()
    assert_same_rows(
        collect_rows(warehouse.archive(DELIVERIES).read()),
        collect_rows(warehouse.raw(DELIVERIES).read()),
    )
    assert ("1,5", "bad_cantidad") in collect_rows(
        get_quarantine_table(warehouse).read(), "cantidad", "problem"
    )
    assert get_delivery_watermark(warehouse) == EPOCH
