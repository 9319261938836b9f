"""Row-level reconciliation of raw against its source, to detect discrepancies that count checks miss."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import period
from supplytrace.functions.quantities import (
    cast_decimals_to_double,
    to_decimal,
    safe_divide,
    total,
)
from supplytrace.ingest.watermarks import filter_sources_to_watermarks, get_watermarks
from supplytrace.operators.tables import (
    differing_columns,
    union_with_table_name,
    union_all,
)
from supplytrace.operators.versions import latest_version
from supplytrace.quality.gate import ERROR, WARN
from supplytrace.schema import ROW_KEY, STAGES, Stage
from supplytrace.sources.dataset import Dataset


def key_findings(
    sources: Mapping[Stage, DataFrame],
    history_df: DataFrame,
    watermarks: Mapping[Stage, datetime],
) -> DataFrame:
    """Return source ids up to the watermark that are missing from raw, and ids deleted from the source.

    Both sides share one aggregation, which also combines each id's versions map-side before the shuffle.
    """
    source_keys_df = union_with_table_name(
        {
            stage: df.select(
                "id",
                "updated_at",
                (F.col("updated_at") <= watermarks[stage]).alias("due"),
            )
            for stage, df in sources.items()
        }
    )
    key_status_df = (
        union_all(
            [
                source_keys_df,
                history_df.select(*ROW_KEY, "updated_at", F.lit(True).alias("stored")),
            ]
        )
        .groupBy(*ROW_KEY)
        .agg(*[F.max(name).alias(name) for name in ("due", "stored", "updated_at")])
    )
    is_deleted = F.col("due").isNull()
    return key_status_df.filter(
        is_deleted | (F.col("due") & F.col("stored").isNull())
    ).select(
        "table_name",
        "id",
        F.when(is_deleted, "deleted_at_source")
        .otherwise("missing_in_raw")
        .alias("finding"),
        F.when(is_deleted, WARN).otherwise(ERROR).alias("severity"),
        "updated_at",
    )


@dataclass(frozen=True)
class KeyCheck:
    """Counts of one table's ids that are missing from raw, or retained in raw after deletion from the source."""

    table_name: str
    missing: int = 0
    deleted: int = 0

    @property
    def severity(self) -> str | None:
        """``ERROR`` if any id is missing, ``WARN`` if there are only deletions, otherwise None."""
        if self.missing:
            return ERROR
        return WARN if self.deleted else None

    def __str__(self) -> str:
        return f"{self.table_name}: raw lacks {self.missing} source ids and keeps {self.deleted} deleted ones"


def check_keys(
    sources: Mapping[Stage, DataFrame],
    raws: Mapping[Stage, DataFrame],
    state: DataFrame,
) -> list[KeyCheck]:
    """Run the blocking check by id. Unlike the count check, this reads every source id."""
    findings_df = key_findings(
        sources,
        union_with_table_name({stage: raws[stage] for stage in sources}),
        get_watermarks(state, sources),
    )
    counts_df = findings_df.groupBy("table_name").agg(
        *[F.count_if(F.col("severity") == level) for level in (ERROR, WARN)]
    )
    counts_by_table = {name: counts for name, *counts in counts_df.collect()}
    return [
        KeyCheck(stage.name, *counts_by_table.get(stage.name, ())) for stage in sources
    ]


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that are missing from raw or deleted from the source."""
    dataset = Dataset(spark, data_dir)
    return key_findings(
        dataset.sources(), dataset.history(), get_watermarks(dataset.state(), STAGES)
    )


def find_drifted_rows(
    stage: Stage, source_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Return ids whose source row differs from the latest raw version, with the columns that differ."""
    columns = [name for name in stage.columns if name != stage.key]
    latest_df = (
        latest_version(raw_df)
        .withColumn("cantidad", to_decimal())
        .select("id", F.struct(*columns).alias("raw"))
    )
    source_row = F.col("source")
    raw_row = F.col("raw")
    joined_df = source_df.select("id", F.struct(*columns).alias("source")).join(
        latest_df, "id"
    )
    return joined_df.filter(source_row != raw_row).select(
        "id",
        differing_columns(source_row, raw_row, columns).alias("differing_columns"),
        source_row["updated_at"].alias("source_updated_at"),
        raw_row["updated_at"].alias("raw_updated_at"),
        (source_row["cantidad"] - raw_row["cantidad"])
        .cast("double")
        .alias("cantidad_difference"),
    )


def stale_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale raw rows that nightly loads will not correct because the watermark has already passed them."""
    dataset = Dataset(spark, data_dir)
    sources = filter_sources_to_watermarks(
        dataset.sources(), get_watermarks(dataset.state(), STAGES)
    )
    return union_with_table_name(
        {
            stage: find_drifted_rows(stage, df, dataset.raw(stage))
            for stage, df in sources.items()
        }
    )


def deleted_share(
    sources: Mapping[Stage, DataFrame], raws: Mapping[Stage, DataFrame]
) -> DataFrame:
    """Return the share of current raw quantity that belongs to ids deleted from the source, per table and month."""
    source_ids = {
        stage: df.select("id", F.lit(True).alias("alive"))
        for stage, df in sources.items()
    }
    is_deleted = F.col("alive").isNull()
    monthly_df = (
        union_with_table_name(
            {
                stage: latest_version(df).join(source_ids[stage], "id", "left")
                for stage, df in raws.items()
            }
        )
        .groupBy("table_name", period())
        .agg(
            F.count("*").alias("events"),
            total().alias("cantidad"),
            F.count_if(is_deleted).alias("deleted_events"),
            total(where=is_deleted).alias("deleted_cantidad"),
        )
    )
    return cast_decimals_to_double(
        monthly_df.withColumn(
            "deleted_share", safe_divide("deleted_cantidad", "cantidad")
        )
    )


def deleted_rows_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the marts are inflated by rows deleted from the source but retained in raw."""
    dataset = Dataset(spark, data_dir)
    return deleted_share(dataset.sources(), dataset.raws())
