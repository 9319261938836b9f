"""Single-table streaming jobs: raw ingestion, latest-version tracking and deduplication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from supplytrace.operators.versions import latest_version
from supplytrace.schema import BILLING, CLINICAL, DELIVERIES, TableSpec
from supplytrace.scratch import new_scratch_path
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import MAX_ROWS_PER_FILE, RAW_MONTH, get_raw_layout
from supplytrace.streaming.playback import replay_as_streams
from supplytrace.streaming.runtime import (
    MicroBatchLog,
    deduplicate_stream,
    start_foreach_batch,
    create_stream_writer,
)


class RawLoader:
    """Appends each archived file exactly once to a raw table partitioned by month.

    Readers of a streaming file sink see only files written by the stream, so batch appends are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self._spark = spark
        self._folder = folder
        self._spec = spec

    def start(
        self, archive_stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start loading unprocessed files from a stream such as ``Archive.stream()``."""
        df = get_raw_layout(self._spec).with_month(archive_stream)
        writer = create_stream_writer(df, self._folder, trigger_interval).options(
            compression="zstd", maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        return (
            writer.format("parquet").partitionBy(RAW_MONTH).start(f"{self._folder}/raw")
        )

    def read(self) -> DataFrame:
        """Return the raw table, including its partition column."""
        schema = get_raw_layout(self._spec).stored_schema(self._spec.raw_schema)
        return self._spark.read.schema(schema).parquet(f"{self._folder}/raw")


def stream_archive_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the clinical history into a new raw table and return that table."""
    loader = RawLoader(spark, new_scratch_path(spark, "raw-loader"), CLINICAL)
    replay_as_streams(
        Dataset(spark, data_dir).raws(CLINICAL),
        lambda streams: loader.start(streams[CLINICAL]),
    )
    return loader.read()


class LatestVersionTracker:
    """Maintains the latest version of each id, even when versions arrive out of order.

    The query itself is stateless. The log retains every id indefinitely, so arbitrarily late corrections apply.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self._folder = folder
        self._newest = partial(
            latest_version, keys=[spec.key], order=spec.version_order
        )
        self._table = MicroBatchLog(
            spark, f"{folder}/current", spec.raw_schema, self._newest
        )

    def start(
        self, raw_stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw rows."""
        return start_foreach_batch(
            raw_stream, self.apply, self._folder, trigger_interval
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the latest version of each id in the micro-batch."""
        self._table.add(self._newest(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return one row per id, as of the last committed micro-batch."""
        return self._table.read()


def stream_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivery history out of order and return the latest version of each delivery."""
    tracker = LatestVersionTracker(
        spark, new_scratch_path(spark, "current-rows"), DELIVERIES
    )
    replay_as_streams(
        Dataset(spark, data_dir).raws(DELIVERIES),
        lambda streams: tracker.start(streams[DELIVERIES]),
    )
    return tracker.read()


class VersionDeduplicator:
    """Emits each source version once, dropping duplicates from retried or rewound loads.

    The deduplication key is all source columns, so a correction with an unchanged timestamp is a new version.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self._folder = folder
        self._columns = spec.columns
        self._table = MicroBatchLog(
            spark,
            f"{folder}/versions",
            StructType([spec.raw_schema[c] for c in spec.columns]),
        )

    def start(
        self, raw_stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw rows, appending only previously unseen versions."""
        return start_foreach_batch(
            deduplicate_stream(raw_stream.select(*self._columns)),
            self._table.add,
            self._folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return all distinct versions emitted so far."""
        return self._table.read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the billing history and return the distinct versions of each billing line."""
    deduplicator = VersionDeduplicator(
        spark, new_scratch_path(spark, "distinct-versions"), BILLING
    )
    replay_as_streams(
        Dataset(spark, data_dir).raws(BILLING),
        lambda streams: deduplicator.start(streams[BILLING]),
    )
    return deduplicator.read()
