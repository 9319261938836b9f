"""Exact medians that, unlike Spark's built-in ``median``, never hold all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from supplytrace.operators.ordering import Ordering, running_total


def doubled_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's total ``weight`` and the sum of its two middle values as ``doubled_median``.

    ``counts`` has one row per group and distinct value. Twice the median of integers is an integer,
    so callers can use it without losing precision.
    """
    weight = F.col(weight_col)
    forward_total = F.col("_up_to")
    reverse_total = F.col("_onwards")
    with_totals = Ordering.measure(counts, keys, [value_col]).annotate(
        counts,
        _up_to=running_total(weight),
        _onwards=running_total(weight, backwards=True),
    )
    total_weight = forward_total + reverse_total - weight
    return (
        with_totals.filter(2 * F.least(forward_total, reverse_total) >= total_weight)
        .groupBy(*keys)
        .agg(
            F.max(total_weight).alias("weight"),
            (F.min(value_col) + F.max(value_col)).alias("doubled_median"),
        )
    )
