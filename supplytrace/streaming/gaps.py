"""Incrementally maintain the gap mart from streams of the four raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from supplytrace.functions.quantities import cast_decimals_to_double
from supplytrace.marts.gaps import QUANTITY_COLUMNS, classify_gap
from supplytrace.marts.refresh import (
    TOTALS_SCHEMA,
    VERSION_COLUMNS,
    add_up,
    compute_adjustments,
    compute_initial_totals,
)
from supplytrace.operators.tables import union_with_table_name
from supplytrace.operators.versions import latest_version
from supplytrace.schema import (
    DELIVERIES,
    ITEM_MONTH_KEY,
    ROW_KEY,
    TEXT,
    BIGINT,
    Stage,
    build_schema,
)
from supplytrace.scratch import new_scratch_path
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import LOOKUP_ROWS_PER_PAGE, Layout
from supplytrace.streaming.playback import replay_as_streams
from supplytrace.streaming.runtime import (
    COMPACTION_INTERVAL,
    MicroBatchLog,
    start_foreach_batch,
)

VERSIONS_SCHEMA = build_schema(
    table_name=TEXT,
    id=BIGINT,
    **{name: DELIVERIES.raw_schema[name].dataType for name in VERSION_COLUMNS},
)
ID_LOOKUP_LAYOUT = Layout(ROW_KEY, page_rows=LOOKUP_ROWS_PER_PAGE)


class StreamingGapMart:
    """Converts each micro-batch of raw versions into signed adjustments to the item-month totals.

    A streaming sum would double-count corrected rows, so the job also tracks each row's contribution
    and retracts it when a newer version arrives. A micro-batch writes only its own versions and the
    affected item-months. Versions are sorted by id, so lookups read only the Parquet pages that contain
    the batch's ids.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge_every: int = COMPACTION_INTERVAL
    ):
        get_latest = partial(latest_version, keys=ROW_KEY)
        self._folder = folder
        self._versions = MicroBatchLog(
            spark,
            f"{folder}/versions",
            VERSIONS_SCHEMA,
            get_latest,
            merge_every,
            ID_LOOKUP_LAYOUT,
        )
        self._totals = MicroBatchLog(
            spark, f"{folder}/totals", TOTALS_SCHEMA, add_up, merge_every
        )

    def start(
        self,
        raw_streams: Mapping[Stage, DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on one stream of raw rows per stage."""
        return start_foreach_batch(
            union_with_table_name(raw_streams).select(*VERSIONS_SCHEMA.names),
            self.apply,
            self._folder,
            trigger_interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. This is idempotent because both logs commit each batch only once."""
        self._versions.add(latest_version(batch_df, ROW_KEY), batch_id)
        new_versions = self._versions.portion(batch_id)
        adjustments = (
            compute_adjustments(self._versions.entries(before=batch_id), new_versions)
            if batch_id
            else compute_initial_totals(new_versions)
        )
        self._totals.add(adjustments, batch_id)

    def read(self) -> DataFrame:
        """Return the full mart as of the last applied micro-batch."""
        totals = self._totals.read().filter("events > 0")
        return cast_decimals_to_double(
            totals.select(
                *ITEM_MONTH_KEY, *QUANTITY_COLUMNS, classify_gap().alias("motivo")
            )
        )


def stream_gap_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four raw histories out of order and return the resulting gap mart."""
    mart = StreamingGapMart(spark, new_scratch_path(spark, "live-gap-mart"))
    replay_as_streams(
        Dataset(spark, data_dir).raws(), mart.start, columns=VERSIONS_SCHEMA.names
    )
    return mart.read()
