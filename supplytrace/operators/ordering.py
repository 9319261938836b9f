"""Skew-tolerant running totals and previous/next values within groups of any size.

A window function sends each group to one task. Here a hot group is split into consecutive blocks at
sampled range boundaries. The window runs within each block, and the carry-over from the other blocks
comes from a summary of one row per block. Without hot groups the plan is a plain window::

    by_date = Ordering.measure(df, ["item"], ["day", "id"])
    by_date.annotate(df, number=row_number(), last_day=previous_non_null(F.col("day")))
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F
from pyspark.sql.types import ArrayType, DateType, TimestampType

from supplytrace.operators.skew import (
    SAMPLES_PER_PARTITION,
    hash_keys,
    collect_sample,
    task_count,
    estimate_num_partitions,
)

# Blocks are hash-partitioned, which balances the load only if each partition gets several blocks.
SAMPLES_PER_BLOCK = SAMPLES_PER_PARTITION // 4


@dataclass(frozen=True)
class WindowAggregate:
    """A cumulative aggregate over an ordered window.

    ``gather`` aggregates values over a window, ``summarize`` aggregates a whole block given the rows'
    sort keys, and ``combine`` merges a row's result within its block with the carry-over from other blocks.
    """

    value: Column
    gather: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = False
    backwards: bool = False


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def running_total(amount: Column, backwards: bool = False) -> WindowAggregate:
    """Sum a non-null ``amount`` up to and including each row, or from that row to the end if ``backwards``."""
    return WindowAggregate(
        amount,
        gather=F.sum,
        summarize=lambda value, sort_key: F.sum(value),
        combine=lambda block_total, carry_over: block_total
        + F.coalesce(carry_over, F.lit(0)),
        includes_own_row=True,
        backwards=backwards,
    )


def row_number() -> WindowAggregate:
    """Assign consecutive 64-bit row numbers starting at 1."""
    return running_total(F.lit(1))


def previous_non_null(value: Column) -> WindowAggregate:
    """Return the nearest non-null ``value`` before each row. Wrap it in a struct to include nulls."""
    return WindowAggregate(
        value,
        gather=_last_non_null,
        summarize=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_non_null(value: Column) -> WindowAggregate:
    """Return the nearest non-null ``value`` after each row."""
    return WindowAggregate(
        value,
        gather=_last_non_null,
        summarize=lambda value, sort_key: F.min_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
        backwards=True,
    )


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, which must have no nulls or ties.

    Empty ``keys`` means a global ordering. Create an instance with :meth:`measure`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    block: Column | None = None
    tasks: int | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Ordering:
        """Choose block boundaries by sampling ``df``, which may be a cheaper table with a similar distribution.

        The boundaries become literals in the plan, so a retried task assigns rows to the same blocks.
        """
        group_hash = hash_keys(df, keys)
        sort_columns = [
            group_hash.alias("_group"),
            *[_to_python_safe_column(df, name).alias(name) for name in order],
        ]
        sort_keys_df, boundaries = df.select(*sort_columns), []
        row_count = sort_keys_df.count()
        num_partitions = estimate_num_partitions(df, row_count)
        for _, group_rows in groupby(
            sorted(collect_sample(sort_keys_df, row_count)),
            key=lambda row: row["_group"],
        ):
            samples = [row.asDict() for row in group_rows]
            if len(samples) > SAMPLES_PER_PARTITION:
                boundaries += samples[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
        if not boundaries:
            return cls(keys, order, tasks=num_partitions)
        boundary_array = F.from_json(
            F.lit(json.dumps(boundaries, default=str)), ArrayType(sort_keys_df.schema)
        )
        is_hot = group_hash.isin(
            sorted({boundary["_group"] for boundary in boundaries})
        )
        block = F.when(
            is_hot,
            _bisect_right(boundary_array, len(boundaries), F.struct(*sort_columns)),
        ).otherwise(0)
        return cls(keys, order, is_hot, block, num_partitions)

    @property
    def splits_groups(self) -> bool:
        """Whether any group is hot. If so, :meth:`annotate` reads the rows of those groups twice."""
        return self.block is not None

    def per_group(
        self, df: DataFrame, transform: Callable[[DataFrame, Ordering], DataFrame]
    ) -> DataFrame:
        """Apply a group-wise ``transform`` to regular and hot groups separately.

        Regular groups are repartitioned by key once, so later windows and aggregations need no shuffle.
        Their partition count scales with the measured row count, which keeps memory per task bounded.
        Only hot groups incur the cost of pre-aggregation and splitting into blocks.
        """
        # The measured table may be smaller than df, so use at least the session's partition count.
        num_partitions = self.tasks and max(self.tasks, task_count(df))

        def transform_regular_groups(regular_df: DataFrame) -> DataFrame:
            partitioned_df = (
                regular_df.repartition(num_partitions, *self.keys)
                if num_partitions
                else regular_df.repartition(*self.keys)
            )
            return transform(partitioned_df, Ordering(self.keys, self.order))

        if not self.splits_groups:
            return transform_regular_groups(df)
        return transform_regular_groups(df.filter(~self.is_hot)).unionByName(
            transform(df.filter(self.is_hot), self)
        )

    def annotate(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate, named after its keyword argument."""
        if not self.splits_groups:
            return df.withColumns(
                {name: self._within(self.keys, agg) for name, agg in aggregates.items()}
            )
        block_keys = [*self.keys, "_block"]
        blocks_df = df.withColumn("_block", self.block)
        # An explicit partition count stops adaptive query execution from coalescing the blocks into one partition.
        partitioned_df = blocks_df.repartition(task_count(df), *block_keys)
        windowed_df = partitioned_df.withColumns(
            {name: self._within(block_keys, agg) for name, agg in aggregates.items()}
        )
        # Safe to broadcast: one row per block of a hot group, bounded by the sample size.
        carry_over_df = F.broadcast(
            self._inherited(blocks_df.filter(self.is_hot), aggregates)
        )
        combined_columns = {
            name: agg.combine(F.col(name), F.col(f"_inherited_{name}"))
            for name, agg in aggregates.items()
        }
        joined_df = windowed_df.withColumn("_part", F.struct(*block_keys)).join(
            carry_over_df, "_part", "left"
        )
        return joined_df.withColumns(combined_columns).select(
            *dict.fromkeys([*df.columns, *aggregates])
        )

    def _within(self, partition_keys: Sequence[str], agg: WindowAggregate) -> Column:
        return agg.gather(agg.value).over(
            _build_window_frame(
                partition_keys, self.order, agg.backwards, agg.includes_own_row
            )
        )

    def _inherited(
        self, blocks_df: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summary_df = blocks_df.groupBy(*self.keys, "_block").agg(
            *[
                agg.summarize(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        return summary_df.select(
            F.struct(*self.keys, "_block").alias("_part"),
            *[
                agg.gather(F.col(name))
                .over(
                    _build_window_frame(
                        self.keys, ["_block"], agg.backwards, includes_own_row=False
                    )
                )
                .alias(f"_inherited_{name}")
                for name, agg in aggregates.items()
            ],
        )


def _build_window_frame(
    partition_keys: Sequence[str],
    order: Sequence[str],
    backwards: bool,
    includes_own_row: bool,
) -> WindowSpec:
    window = Window.partitionBy(*partition_keys).orderBy(
        *map(F.desc if backwards else F.asc, order)
    )
    return window.rowsBetween(Window.unboundedPreceding, 0 if includes_own_row else -1)


def _to_python_safe_column(df: DataFrame, name: str) -> Column:
    """Convert dates and timestamps to integers so order and precision survive a round trip through Python."""
    converters = {DateType(): F.unix_date, TimestampType(): F.unix_micros}
    return converters.get(df.schema[name].dataType, F.col)(name)


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.try_element_at(sorted_array, index + stride) <= target, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    # Wrap the value in a single-element array so it is evaluated once rather than at every step.
    return F.transform(F.array(value), search)[0]
