"""A change feed of stock position states, derived from full snapshots of the stock table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from supplytrace.operators.ordering import Ordering, previous_non_null
from supplytrace.operators.tables import union_all
from supplytrace.operators.versions import content_changes, latest_version
from supplytrace.schema import TIMESTAMP, QUANTITY, STOCK, TEXT, BIGINT, build_schema
from supplytrace.scratch import materialized, new_scratch_path
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import StoredTable
from supplytrace.streaming.playback import in_time_order, replay_as_streams
from supplytrace.streaming.runtime import MicroBatchLog, start_foreach_batch

CHANGE_FEED_SCHEMA = build_schema(
    id=BIGINT,
    changed_at=TIMESTAMP,
    old_estado=TEXT,
    new_estado=TEXT,
    old_since=TIMESTAMP,
    cantidad=QUANTITY,
)
CURRENT_STATE_SCHEMA = build_schema(id=BIGINT, captured_at=TIMESTAMP, estado=TEXT)


def _find_state_runs(captures: DataFrame, ordering: Ordering) -> DataFrame:
    """Return the first snapshot of each state run, with the previous state and its start time in ``ended``."""
    run_starts = content_changes(captures, ordering, ["estado"]).drop("before")
    return ordering.annotate(
        run_starts, ended=previous_non_null(F.struct("estado", "captured_at"))
    )


def _to_change_events(state_runs: DataFrame) -> DataFrame:
    return state_runs.filter(F.col("ended").isNotNull()).select(
        "id",
        F.col("captured_at").alias("changed_at"),
        F.col("ended.estado").alias("old_estado"),
        F.col("estado").alias("new_estado"),
        F.col("ended.captured_at").alias("old_since"),
        "cantidad",
    )


class StockChangeFeed:
    """Emits a change event whenever a position's ``estado`` differs from its previous snapshot.

    Snapshots must arrive in event-time order. Between micro-batches, the job stores only each position's
    current state and the time of the snapshot in which that state began.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._feed = MicroBatchLog(spark, f"{folder}/feed", CHANGE_FEED_SCHEMA)
        self._present = StoredTable(spark, f"{folder}/present", CURRENT_STATE_SCHEMA)

    def start(
        self, captures: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of stock snapshot rows."""
        projected = captures.select("id", "captured_at", "estado", "cantidad")
        return start_foreach_batch(
            projected, self.apply, self._folder, trigger_interval
        )

    def apply(self, captures: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, which may contain several snapshots or part of one."""
        if batch_id <= self._present.note().get("portion", -1):
            return
        ordering = Ordering.measure(captures, ["id"], ["captured_at"])
        with materialized(
            ordering.per_group(
                union_all([self._present.read(), captures]), _find_state_runs
            )
        ) as state_runs:
            self._feed.add(_to_change_events(state_runs), batch_id)
            current_state = latest_version(state_runs, ["id"], ["captured_at"]).select(
                *CURRENT_STATE_SCHEMA.names
            )
            self._present.publish(current_state, portion=batch_id)

    def read(self) -> DataFrame:
        """Return all change events emitted so far."""
        return self._feed.read()


def stream_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stock snapshots in event-time order and return the state change feed."""
    feed = StockChangeFeed(spark, new_scratch_path(spark, "stock-changes"))
    sources = {STOCK: Dataset(spark, data_dir).source(STOCK)}
    replay_as_streams(
        sources, lambda streams: feed.start(streams[STOCK]), in_time_order
    )
    return feed.read()
