"""Snapshot ingestion for tables that are overwritten in place and have no change time, such as stock on hand.

Their history can only be preserved by taking full snapshots. Each snapshot is either stored in full, or
reduced to the rows that differ from what is already stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import from_micros
from supplytrace.functions.quantities import total
from supplytrace.operators.ordering import Ordering, previous_non_null, row_number
from supplytrace.operators.skew import lookup_join
from supplytrace.operators.tables import conform_to_schema, union_all
from supplytrace.operators.versions import content_changes, latest_version
from supplytrace.schema import STOCK, TableSpec
from supplytrace.scratch import materialize
from supplytrace.sources.archive import Batch
from supplytrace.sources.dataset import Dataset
from supplytrace.sources.table import StoredTable
from supplytrace.sources.warehouse import Warehouse

# Retention rules: name -> (calendar unit, number of most recent periods that retain a snapshot).
RETENTION = {"daily": ("day", 7), "weekly": ("week", 4), "monthly": ("month", 6)}


def read_change_history(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read the history written by :func:`append_changes`: the snapshot columns and a per-key ``version``."""
    return conform_to_schema(warehouse.raw(spec.changes).read(), spec.changes.schema)


def append_changes(
    warehouse: Warehouse, spec: TableSpec, snapshots_df: DataFrame
) -> None:
    """Archive the snapshot rows that are new or differ from their key's previous row, then append them to raw.

    ``snapshots_df`` may contain several snapshots. Reverting to earlier values counts as a change. Rows that are
    not newer than their key's stored version are skipped, so loading a snapshot is idempotent.
    """
    key_col, timestamp_col = spec.key, spec.cursor
    stored_df = latest_version(
        read_change_history(warehouse, spec), [key_col], ["version"]
    )
    stored_versions_df = stored_df.select(
        key_col,
        F.col(timestamp_col).alias("stored_at"),
        F.col("version").alias("stored_version"),
    )
    pending_df = lookup_join(
        snapshots_df.select(*spec.columns), stored_versions_df, [key_col], "left"
    ).filter(F.col("stored_at").isNull() | (F.col(timestamp_col) > F.col("stored_at")))

    def number_new_changes(df: DataFrame, ordering: Ordering) -> DataFrame:
        changes_df = content_changes(df, ordering, spec.content)
        return ordering.annotate(
            changes_df.filter(F.col("version").isNull()), number=row_number()
        )

    numbered_df = Ordering.measure(snapshots_df, [key_col], [timestamp_col]).per_group(
        union_all([pending_df, stored_df]), number_new_changes
    )
    version = F.zeroifnull("stored_version") + F.col("number")
    changes_df = numbered_df.select(*spec.columns, version.alias("version"))
    batch = Batch(datetime.now(timezone.utc))
    warehouse.raw(spec.changes).append(
        warehouse.archive(spec.changes).write_batch(changes_df, batch)
    )


def stock_hash_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change history from the stock snapshots: backfill the older ones, then load the latest."""
    snapshots_df = Dataset(spark, data_dir).source(STOCK)
    warehouse = Warehouse.scratch(spark)
    (latest_micros,) = snapshots_df.agg(F.unix_micros(F.max("captured_at"))).first()
    if latest_micros is not None:
        append_changes(
            warehouse,
            STOCK,
            snapshots_df.filter(F.col("captured_at") < from_micros(latest_micros)),
        )
        append_changes(
            warehouse,
            STOCK,
            snapshots_df.filter(F.col("captured_at") == from_micros(latest_micros)),
        )
    return read_change_history(warehouse, STOCK)


class SnapshotBatches(Batch):
    """The snapshots loaded in one run. They share an archive directory, but each has its own batch id."""

    def stamp(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        snapshot_batch_id = F.md5(
            F.concat_ws("/", F.lit(self.id), F.unix_micros(spec.cursor))
        )
        return super().stamp(df, spec).withColumn("_batch_id", snapshot_batch_id)


def load_snapshots(
    warehouse: Warehouse, spec: TableSpec, snapshots_df: DataFrame
) -> None:
    """Archive every snapshot in full, including unchanged rows, then append them all to raw."""
    archived_df = warehouse.archive(spec).write_batch(
        snapshots_df, SnapshotBatches(datetime.now(timezone.utc))
    )
    warehouse.raw(spec).append(archived_df)


def compute_snapshot_turnover(snapshots_df: DataFrame) -> DataFrame:
    """Return each stock snapshot's size, total quantity, and counts of ids added and removed since the previous one."""

    def add_last_seen(df: DataFrame, ordering: Ordering) -> DataFrame:
        positions_df = df.groupBy("id", "captured_at", "cantidad").agg(
            F.count("*").alias("copies")
        )
        return ordering.annotate(
            positions_df, last_seen=previous_non_null(F.col("captured_at"))
        )

    last_seen_totals_df = (
        Ordering.measure(snapshots_df, ["id"], ["captured_at"])
        .per_group(snapshots_df, add_last_seen)
        .groupBy("captured_at", "last_seen")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("ids"),
            total().alias("cantidad"),
        )
    )
    snapshot_totals_df = materialize(
        last_seen_totals_df.groupBy("captured_at").agg(
            F.sum("copies").alias("rows_loaded"),
            F.sum("ids").alias("distinct_ids"),
            F.sum("cantidad").cast("double").alias("cantidad"),
            F.max(F.struct("last_seen", "ids")).alias("most_recent"),
        )
    )
    # Retained ids are those last seen in the immediately preceding snapshot.
    was_in_previous = F.col("most_recent.last_seen") == F.col("before.captured_at")
    retained_count = F.when(was_in_previous, F.col("most_recent.ids")).otherwise(0)
    time_ordering = Ordering.measure(snapshot_totals_df, [], ["captured_at"])
    return time_ordering.annotate(
        snapshot_totals_df,
        before=previous_non_null(F.struct("captured_at", "distinct_ids")),
    ).select(
        "captured_at",
        "rows_loaded",
        "distinct_ids",
        (F.col("distinct_ids") - retained_count).alias("ids_added"),
        (F.zeroifnull("before.distinct_ids") - retained_count).alias("ids_gone"),
        "cantidad",
    )


def stock_full_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every stock snapshot in full, and report the id turnover between consecutive snapshots."""
    warehouse = Warehouse.scratch(spark)
    load_snapshots(warehouse, STOCK, Dataset(spark, data_dir).source(STOCK))
    return compute_snapshot_turnover(warehouse.raw(STOCK).read())


def get_last_capture_per_period(
    snapshots_df: DataFrame, timestamp_col: str, unit: str, num_periods: int
) -> list[datetime]:
    """Return the last capture time in each of the latest ``num_periods`` periods that contain a snapshot."""
    last_captures_df = snapshots_df.groupBy(F.date_trunc(unit, timestamp_col)).agg(
        F.unix_micros(F.max(timestamp_col)).alias("at")
    )
    return [
        from_micros(row.at)
        for row in last_captures_df.orderBy(F.desc("at")).take(num_periods)
    ]


def apply_retention_policy(
    snapshots_df: DataFrame,
    target: StoredTable,
    timestamp_col: str,
    rules: Mapping[str, tuple[str, int]] = RETENTION,
) -> DataFrame:
    """Publish to ``target`` only the snapshots retained by ``rules``.

    Returns one row per snapshot, with a flag per rule and a ``kept`` flag that is true if any rule retains it.
    """
    counts_df = materialize(
        snapshots_df.groupBy(timestamp_col).agg(F.count("*").alias("row_count"))
    )
    retained_times = {
        rule: get_last_capture_per_period(counts_df, timestamp_col, unit, num_periods)
        for rule, (unit, num_periods) in rules.items()
    }
    retained_times["kept"] = sorted(set().union(*retained_times.values()))
    flags = {
        name: F.col(timestamp_col).isin(timestamps)
        for name, timestamps in retained_times.items()
    }
    target.publish(snapshots_df.filter(flags["kept"]))
    return counts_df.withColumns(flags)


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the stock snapshots to seven daily, four weekly and six monthly ones, and report which are retained."""
    target = Warehouse.scratch(spark).table("existencias_snapshots")
    return apply_retention_policy(
        Dataset(spark, data_dir).source(STOCK), target, STOCK.cursor
    )
