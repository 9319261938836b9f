"""Shared streaming utilities: query setup, deduplication and an idempotent micro-batch sink."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from supplytrace.session import configure_session, create_small_df
from supplytrace.sources.files import CommitLog
from supplytrace.sources.table import UNSORTED_LAYOUT, Layout, create_parquet_writer

# State that never expires grows with the table, so it is kept on disk rather than on the heap.
# These defaults apply only to settings not already configured on the session.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

COMPACTION_INTERVAL = 24


def create_stream_writer(
    stream: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``folder``.

    ``trigger_interval`` is a duration such as ``"5 minutes"``, or None to process the available input and stop.
    """
    conf = configure_session(stream.sparkSession).conf
    for key, value in STATE_STORE_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch id."""
    return (
        create_stream_writer(stream, folder, trigger_interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, however late the duplicates arrive. Requires update output mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation combines them
    map-side. A row is new if all of its occurrences have the same micro-batch timestamp.
    """
    timestamped = stream.withColumn("_portion_time", F.current_timestamp())
    is_new = F.min("_portion_time") == F.max("_portion_time")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


class MicroBatchLog:
    """A log-structured table that commits each micro-batch exactly once, to its own directory.

    If later rows supersede earlier ones, ``merge_fn`` resolves them (merge-on-read), so a batch writes only its
    own rows. Every ``merge_every`` batches, the new batches are compacted into one *run*, along with any
    preceding runs that span no more batches. The directory count and write amplification therefore grow only
    logarithmically with the number of batches. Files are sorted according to ``layout``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        merge_every: int = COMPACTION_INTERVAL,
        layout: Layout = UNSORTED_LAYOUT,
    ):
        self._spark = configure_session(spark)
        self._schema = schema
        self._merge = merge_fn
        self._merge_every = merge_every
        self._layout = layout
        self._portions = CommitLog(spark, f"{path}/portions")
        self._runs = CommitLog(spark, f"{path}/merged")

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it is already committed."""
        if batch_id <= max(self._portions.paths(), default=-1):
            # Evaluate the batch anyway, because a stateful query commits its state only when the rows are computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self._portions.writing(batch_id) as commit:
            sorted_df = (
                batch_df.sortWithinPartitions(*self._layout.sort_by)
                if self._layout.sort_by
                else batch_df
            )
            create_parquet_writer(sorted_df, page_rows=self._layout.page_rows).parquet(
                commit.path
            )
        run_ends = self._run_ends()
        if batch_id - max(run_ends, default=-1) > self._merge_every:
            self._write_run(run_ends, batch_id)

    def portion(self, batch_id: int) -> DataFrame:
        """Return the stored rows of one recent micro-batch."""
        return self._read([self._portions.paths()[batch_id]])

    def entries(self, before: float = math.inf) -> DataFrame:
        """Return the stored rows without merging, optionally limited to batch ids less than ``before``."""
        return self._read(self._folders(before))

    def read(self) -> DataFrame:
        """Return the merged table as of the last committed micro-batch."""
        return self._merge(self.entries())

    def _write_run(self, run_ends: Sequence[int], batch_id: int) -> None:
        boundaries = [-1, *run_ends]
        while (
            len(boundaries) > 1
            and boundaries[-1] - boundaries[-2] <= batch_id - boundaries[-1]
        ):
            boundaries.pop()
        folders = self._folders()
        with self._runs.writing(batch_id) as run:
            self._layout.write(
                self._merge(self._read(folders[len(boundaries) - 1 :])), run.path
            )
            run.note.update(follows=boundaries[1:])
        # Retain the superseded files until the next compaction, as in-flight queries may still be reading them.
        self._runs.discard_own(keep=1, needed=folders)
        self._portions.discard_own(keep=1, needed=folders)

    def _run_ends(self, before: float = math.inf) -> list[int]:
        """Return the last batch id of each active run, oldest first."""
        latest_run = next(
            (run for run in self._runs.newest_first() if run.number < before), None
        )
        return (
            [*latest_run.note.get("follows", ()), latest_run.number]
            if latest_run
            else []
        )

    def _folders(self, before: float = math.inf) -> list[str]:
        """Return the paths of the active runs, followed by those of the uncompacted batches."""
        run_ends = self._run_ends(before)
        run_paths = self._runs.paths()
        batch_paths = [
            path
            for batch_id, path in self._portions.paths().items()
            if max(run_ends, default=-1) < batch_id < before
        ]
        return [*(run_paths[end] for end in run_ends), *batch_paths]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)
