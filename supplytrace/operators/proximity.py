"""Time-range and as-of joins that avoid a per-key cross product, however many rows a key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from supplytrace.functions.dates import floor_divide
from supplytrace.operators.ordering import Ordering, previous_non_null
from supplytrace.operators.skew import lookup_join
from supplytrace.operators.tables import union_all


def flag_matches_in_window(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    before: int,
    after: int,
) -> DataFrame:
    """Add ``answered``: whether a right row with the same keys occurs from ``before`` earlier to ``after`` later.

    ``event_time`` must be an integer on both sides, and both bounds are inclusive. Time is bucketed by the
    window length, so a window covers the end of one bucket and the start of the next. It contains a match
    if and only if it includes the last right row of the first bucket or the first right row of the second.
    """
    window_length = before + after + 1
    bucket = floor_divide(event_time, window_length)
    null_time = F.lit(None).cast("long")
    bucket_entries = F.array(
        F.struct(
            bucket.alias("_bucket"), event_time.alias("_last"), null_time.alias("_next")
        ),
        F.struct(
            (bucket - 1).alias("_bucket"),
            null_time.alias("_last"),
            event_time.alias("_next"),
        ),
    )
    bucket_bounds_df = (
        right_df.select(*keys, F.inline(bucket_entries))
        .groupBy(*keys, "_bucket")
        .agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    )
    bucketed_df = left_df.withColumn(
        "_bucket", floor_divide(event_time - before, window_length)
    )
    has_match = (F.col("_last") >= event_time - before) | (
        F.col("_next") <= event_time + after
    )
    joined_df = lookup_join(bucketed_df, bucket_bounds_df, [*keys, "_bucket"], "left")
    return joined_df.select(
        *left_df.columns, F.coalesce(has_match, F.lit(False)).alias("answered")
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
) -> DataFrame:
    """Add ``latest``: a struct of the last event with the same keys at or before the row's ``time_column``.

    ``id_column`` uniquely identifies a row on each side; among simultaneous events, the greatest id is used.
    Both sides are unioned and sorted, and each event is forward-filled until the next one.
    """
    event = F.struct(*[name for name in events_df.columns if name not in keys])
    combined_df = union_all(
        [df, events_df.select(*keys, time_column, id_column, event.alias("_event"))]
    )
    combined_df = combined_df.withColumn("_is_row", F.isnull("_event"))
    ordering = Ordering.measure(combined_df, keys, [time_column, "_is_row", id_column])
    return (
        ordering.annotate(combined_df, latest=previous_non_null(F.col("_event")))
        .filter("_is_row")
        .select(*df.columns, "latest")
    )
