"""Incrementally refresh item-month totals from new row versions, without re-aggregating the full raw history.

A new version adds its quantity to its item-month, and the version it supersedes is retracted from its original
item-month. The totals also track row counts, so an item-month is deleted when its last row is retracted.
"""

from __future__ import annotations

from collections.abc import Callable, Set
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType

from supplytrace.functions.dates import period, utc
from supplytrace.functions.quantities import TOTAL_TYPE, cast_decimals_to_double
from supplytrace.marts.gaps import QUANTITY_COLUMNS, sum_by_stage, sum_stage_totals
from supplytrace.operators.tables import union_with_table_name, union_all
from supplytrace.operators.versions import (
    VERSION_ORDER,
    latest_version,
    get_latest_versions_for_keys,
)
from supplytrace.schema import (
    ITEM_MONTH_KEY,
    ROW_KEY,
    STAGES,
    TEXT,
    BIGINT,
    extended,
    build_schema,
)
from supplytrace.scratch import working_tables
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import StoredTable
from supplytrace.sources.warehouse import Warehouse

# Schema shared by the totals and their signed adjustments.
TOTALS_SCHEMA = build_schema(
    insumo_codigo=TEXT,
    periodo=DateType(),
    **dict.fromkeys(QUANTITY_COLUMNS, TOTAL_TYPE),
    events=BIGINT,
)

# The columns of a row version that are needed to maintain the totals.
VERSION_COLUMNS = (*VERSION_ORDER, "insumo_codigo", "fecha", "cantidad")


def compute_initial_totals(current_df: DataFrame) -> DataFrame:
    """Compute the totals for an initial load, given one version per row key and no prior versions to retract."""
    return current_df.groupBy("insumo_codigo", period()).agg(
        *sum_by_stage(STAGES), F.count("*").alias("events")
    )


def compute_adjustments(history_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute signed adjustments to each item-month's stage quantities and ``events`` count.

    ``incoming_df`` must have one version per row key. Versions that are not newer than the latest in
    ``history_df`` are ignored, so out-of-order and replayed versions are safe.
    """
    version = F.struct(*VERSION_COLUMNS)
    previous_versions = get_latest_versions_for_keys(
        history_df, incoming_df, ROW_KEY
    ).select(*ROW_KEY, version.alias("old"))
    signed_versions = F.array(
        F.col("new").withField("sign", F.lit(1)),
        F.col("old").withField("sign", F.lit(-1)),
    )
    return (
        incoming_df.select(*ROW_KEY, version.alias("new"))
        .join(previous_versions, list(ROW_KEY), "left")
        .filter("old IS NULL OR old < new")
        .select("table_name", F.inline(signed_versions))
        .filter(F.col("sign").isNotNull())
        .groupBy("insumo_codigo", period())
        .agg(
            *sum_by_stage(STAGES, F.col("cantidad") * F.col("sign")),
            F.sum("sign").alias("events"),
        )
    )


def add_up(parts: DataFrame, *extra: Column) -> DataFrame:
    """Sum totals and adjustments per item-month, along with any ``extra`` aggregates."""
    return parts.groupBy(*ITEM_MONTH_KEY).agg(
        *sum_stage_totals(), F.sum("events").alias("events"), *extra
    )


def apply_adjustments(totals: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Merge ``adjustments`` into ``totals``. The ``action`` column marks each row as inserted, updated or unchanged."""
    quantity_changed = F.greatest(*[F.col(name) != 0 for name in QUANTITY_COLUMNS])
    combined_df = union_all(
        [
            totals.withColumn("stored", F.lit(True)),
            adjustments.withColumn("moved", quantity_changed),
        ]
    )
    action = (
        F.when(F.count("stored") == 0, "inserted")
        .when(F.some("moved"), "updated")
        .otherwise("unchanged")
    )
    return add_up(combined_df, action.alias("action")).filter("events > 0")


def get_totals_table(warehouse: Warehouse) -> StoredTable:
    """Return the totals table maintained by :func:`refresh_totals`, with each row's action from the last refresh."""
    return warehouse.table("item_month_totals", extended(TOTALS_SCHEMA, action=TEXT))


def refresh_totals(
    totals_table: StoredTable,
    parts: Set[str],
    read_parts: Callable[[Set[str]], DataFrame],
) -> bool:
    """Incrementally refresh the stored totals from a raw history and return whether anything changed.

    The history consists of named, immutable ``parts``, and ``read_parts`` returns the union of a subset of them.
    Processed parts are recorded in the same commit as the totals, so each is counted exactly once regardless of
    its row timestamps. If a processed part is missing, such as after compaction, the totals are fully recomputed.
    """
    processed_parts = set(totals_table.note().get("parts", ()))
    stored_totals = totals_table.read()
    if processed_parts == parts:
        return False
    if not processed_parts <= parts:
        processed_parts = set()
        stored_totals = stored_totals.limit(0)
    incoming_df = latest_version(read_parts(parts - processed_parts), ROW_KEY).select(
        *ROW_KEY, *VERSION_COLUMNS
    )
    with working_tables() as store:
        adjustments = (
            compute_adjustments(read_parts(processed_parts), store(incoming_df))
            if processed_parts
            else compute_initial_totals(incoming_df)
        )
        totals_table.publish(
            apply_adjustments(stored_totals, adjustments), parts=sorted(parts)
        )
    return True


def refresh_from_raw(warehouse: Warehouse) -> bool:
    """Refresh a warehouse's totals from the raw files written since the last refresh."""
    writes_by_stage = {stage: warehouse.raw(stage).writes() for stage in STAGES}

    def read_parts(parts: Set[str]) -> DataFrame:
        files_by_stage = {
            stage: [file for part in parts & writes.keys() for file in writes[part]]
            for stage, writes in writes_by_stage.items()
        }
        return union_with_table_name(
            {
                stage: warehouse.raw(stage).read_files(files)
                for stage, files in files_by_stage.items()
            }
        )

    return refresh_totals(
        get_totals_table(warehouse), set().union(*writes_by_stage.values()), read_parts
    )


def gap_incremental_refresh(
    spark: SparkSession, data_dir: str, stored_before: datetime = utc(2026, 3, 1)
) -> DataFrame:
    """Store item-month totals for loads before ``stored_before``, merge in later loads and return the result."""
    history_df = Dataset(spark, data_dir).history()
    totals_table = get_totals_table(Warehouse.scratch(spark))
    load_filters = {
        "earlier": F.col("_ingested_at") < stored_before,
        "later": F.col("_ingested_at") >= stored_before,
    }
    for available_parts in ({"earlier"}, {"earlier", "later"}):
        refresh_totals(
            totals_table,
            available_parts,
            lambda parts: union_all(
                history_df.filter(load_filters[part]) for part in parts
            ),
        )
    return cast_decimals_to_double(
        totals_table.read().select(*ITEM_MONTH_KEY, *QUANTITY_COLUMNS, "action")
    )
