"""Operators for versioned records: select the latest version per key and detect content changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from supplytrace.operators.ordering import Ordering, previous_non_null
from supplytrace.operators.pruning import prune_by_keys

# Order versions by update time, with ingestion time as the tiebreaker.
VERSION_ORDER = ("updated_at", "_ingested_at")


def latest_version(
    history: DataFrame,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest row per key by ``order``, deduplicating updates and repeated loads.

    Spark keeps only each task's top-ranked row per key before the shuffle, so skewed keys are not a
    bottleneck. Filter the result rather than ``history``, as a correction can change any non-key column.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        history.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


def latest_version_agg(
    columns: Sequence[str], order: Sequence[str] = VERSION_ORDER
) -> Column:
    """Return the aggregate form of :func:`latest_version`, for streaming or use with other aggregates."""
    return F.max_by(F.struct(*columns), F.struct(*order))


def get_latest_versions_for_keys(
    history: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest version of each key in ``keys_df``.

    Cost scales with the requested keys rather than the full history. The result may include a few
    extra keys, so join it to ``keys_df``.
    """
    return latest_version(prune_by_keys(history, keys_df, keys), keys, order)


def content_changes(
    versions: DataFrame, ordering: Ordering, content: Sequence[str]
) -> DataFrame:
    """Return each key's first version and every version whose ``content`` differs from the previous one.

    The added ``before`` struct holds the previous version's content and ordering columns. Values are
    compared directly with null-safe equality, so a hash collision cannot hide a change.
    """
    # Duplicates never count as changes, so deduplicate only when they could make a block too large.
    if ordering.splits_groups:
        versions = versions.distinct()
    tracked_columns = list(dict.fromkeys([*content, *ordering.order]))
    with_previous_df = ordering.annotate(
        versions, before=previous_non_null(F.struct(*tracked_columns))
    )
    previous_version = F.col("before")
    previous_content = F.struct(
        *[previous_version[name].alias(name) for name in content]
    )
    return with_previous_df.filter(
        previous_version.isNull() | (previous_content != F.struct(*content))
    )
