"""Streaming monitors for daily change volume and for deliveries with no clinical record."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from supplytrace.functions.dates import to_micros
from supplytrace.operators.proximity import flag_matches_in_window
from supplytrace.operators.tables import union_with_table_name
from supplytrace.operators.versions import VERSION_ORDER
from supplytrace.schema import (
    CLINICAL,
    DELIVERIES,
    TIMESTAMP,
    QUANTITY,
    ROW_KEY,
    SUPPLY_MATCH_KEY,
    TEXT,
    BIGINT,
    Stage,
    build_schema,
)
from supplytrace.scratch import materialized, new_scratch_path
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import StoredTable
from supplytrace.streaming.playback import in_time_order, replay_as_streams
from supplytrace.streaming.runtime import (
    MicroBatchLog,
    deduplicate_stream,
    start_foreach_batch,
)

ACTIVITY_SCHEMA = build_schema(
    table_name=TEXT,
    window_start=TIMESTAMP,
    changes=BIGINT,
    backdated=BIGINT,
    oldest_fecha=DateType(),
)
ALERT_SCHEMA = build_schema(
    entrega_id=BIGINT,
    insumo_codigo=TEXT,
    sector_destino=TEXT,
    cantidad=QUANTITY,
    due_at=TIMESTAMP,
)
PENDING_SCHEMA = build_schema(
    table_name=TEXT,
    id=BIGINT,
    insumo_codigo=TEXT,
    sector_destino=TEXT,
    cantidad=QUANTITY,
    updated_at=TIMESTAMP,
)


def _aggregate_activity(parts: DataFrame) -> DataFrame:
    return parts.groupBy("table_name", "window_start").agg(
        F.sum("changes").alias("changes"),
        F.sum("backdated").alias("backdated"),
        F.min("oldest_fecha").alias("oldest_fecha"),
    )


class ChangeActivityMonitor:
    """Counts changes per table in 24-hour tumbling windows aligned to the nightly load at ``load_hour`` UTC.

    A change is backdated if its business date precedes it by more than ``backdated_days``. Reloaded rows are
    deduplicated. There is no watermark, because a rewound load can deliver arbitrarily late changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_hour: int = 9,
        backdated_days: int = 7,
    ):
        self._folder = folder
        self._load_hour = load_hour
        self._backdated_days = backdated_days
        self._counts = MicroBatchLog(
            spark, f"{folder}/activity", ACTIVITY_SCHEMA, _aggregate_activity
        )

    def start(
        self,
        raw_streams: Mapping[Stage, DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on one stream of raw rows per stage."""
        changes = deduplicate_stream(
            union_with_table_name(raw_streams).select(*ROW_KEY, "updated_at", "fecha")
        )
        return start_foreach_batch(changes, self._count, self._folder, trigger_interval)

    def read(self) -> DataFrame:
        """Return one row per table and window with at least one change."""
        return self._counts.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        window = F.window(
            "updated_at", "24 hours", startTime=f"{self._load_hour} hours"
        )
        counts = batch_df.groupBy(
            "table_name", window["start"].alias("window_start")
        ).agg(
            F.count("*").alias("changes"),
            F.count_if(F.datediff("updated_at", "fecha") > self._backdated_days).alias(
                "backdated"
            ),
            F.min("fecha").alias("oldest_fecha"),
        )
        self._counts.add(counts, batch_id)


def stream_daily_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four raw histories and return change volume and backdated entries per table and day."""
    monitor = ChangeActivityMonitor(spark, new_scratch_path(spark, "change-activity"))
    replay_as_streams(
        Dataset(spark, data_dir).raws(),
        monitor.start,
        columns=("id", "fecha", *VERSION_ORDER),
    )
    return monitor.read()


class UnrecordedDeliveryMonitor:
    """Emits one alert per delivery with no clinical record of the same item and quantity in its match window.

    The window spans from ``lookback`` before the delivery to ``lookahead`` after it. Each stream must arrive in
    event-time order, but either may run ahead. State holds only unmatched deliveries and recent clinical rows.
    A stream-stream join would instead emit every matching pair, which is quadratic for a hot key,
    and could not flush the pending deliveries when the input ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookback: timedelta = timedelta(hours=24),
        lookahead: timedelta = timedelta(hours=72),
    ):
        self._folder = folder
        self._early = to_micros(lookback)
        self._late = to_micros(lookahead)
        self._alerts = MicroBatchLog(spark, f"{folder}/alerts", ALERT_SCHEMA)
        self._waiting = StoredTable(spark, f"{folder}/waiting", PENDING_SCHEMA)

    def start(
        self,
        source_streams: Mapping[Stage, DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on the delivery and clinical record streams."""
        combined = union_with_table_name(
            {stage: source_streams[stage] for stage in (DELIVERIES, CLINICAL)}
        ).select(*PENDING_SCHEMA.names)
        return start_foreach_batch(combined, self.apply, self._folder, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from the union of both streams."""
        state = self._waiting.note()
        if state.get("closed"):
            raise RuntimeError(
                f"The alerts in {self._folder} were closed and take no more input"
            )
        if batch_id <= state.get("portion", -1):
            return
        event_time = F.unix_micros("updated_at")
        is_delivery = F.col("table_name") == DELIVERIES.name
        watermarks = state.get("reached", {}) | dict(
            batch_df.groupBy("table_name").agg(F.max(event_time)).collect()
        )
        # Use strict comparisons: a stream may still deliver rows with a timestamp equal to its watermark.
        is_overdue = F.coalesce(
            event_time + self._late < watermarks.get(CLINICAL.name), F.lit(False)
        )
        is_expired = F.coalesce(
            event_time + self._early < watermarks.get(DELIVERIES.name), F.lit(False)
        )

        candidates = self._waiting.read().unionByName(batch_df.filter("cantidad > 0"))
        clinical_records = candidates.filter(~is_delivery)
        flagged = flag_matches_in_window(
            candidates.filter(is_delivery),
            clinical_records,
            SUPPLY_MATCH_KEY,
            event_time,
            self._early,
            self._late,
        )
        with materialized(
            flagged.filter(~F.col("answered")).drop("answered")
        ) as unmatched:
            self._alerts.add(self._as_alerts(unmatched.filter(is_overdue)), batch_id)
            pending = unmatched.filter(~is_overdue).unionByName(
                clinical_records.filter(~is_expired)
            )
            self._waiting.publish(pending, portion=batch_id, reached=watermarks)

    def close(self) -> None:
        """Mark the end of the input and emit alerts for all pending deliveries."""
        state = self._waiting.note()
        if not state.get("closed"):
            pending = self._waiting.read().filter(
                F.col("table_name") == DELIVERIES.name
            )
            self._alerts.add(self._as_alerts(pending), state.get("portion", -1) + 1)
            self._waiting.publish(pending.limit(0), closed=True)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()

    def _as_alerts(self, deliveries: DataFrame) -> DataFrame:
        due_at = F.timestamp_micros(F.unix_micros("updated_at") + self._late)
        return deliveries.withColumns(
            {"entrega_id": F.col("id"), "due_at": due_at}
        ).select(*ALERT_SCHEMA.names)


def stream_unrecorded_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries and clinical records in event-time order and return alerts for unrecorded deliveries."""
    monitor = UnrecordedDeliveryMonitor(
        spark, new_scratch_path(spark, "unrecorded-alerts")
    )
    sources = Dataset(spark, data_dir).sources(DELIVERIES, CLINICAL)
    replay_as_streams(sources, monitor.start, in_time_order, PENDING_SCHEMA.names)
    monitor.close()
    return monitor.read()
