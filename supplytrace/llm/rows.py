"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

# Composite key that identifies a document even when ids are null or duplicated.
ROW_KEY = ("key_a", "key_b")

# Oversample by this factor before truncating, so that random variation does not leave a sample too small.
OVERSAMPLING = 2


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def to_utf8_bytes(name: str) -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty(name).cast("binary")


def build_row_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build the ``ROW_KEY`` hash columns. Rows share a key only if both their id and their text match."""
    return dict(
        zip(
            ROW_KEY,
            (F.xxhash64(column(id_column)), F.xxhash64(text_or_empty(text_column))),
        )
    )


def deduplicate_by_row_key(rows: DataFrame) -> DataFrame:
    """Keep one row per ``ROW_KEY``, chosen deterministically. Duplicates are also dropped before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(F.xxhash64(*map(column, rows.columns)))
    )
    return (
        rows.withColumn("copy_number", row_number)
        .filter("copy_number = 1")
        .drop("copy_number")
    )


def select(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Select ``columns``, aliasing each to its keyword name."""
    return rows.select(*(expr.alias(name) for name, expr in columns.items()))


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working ``columns``."""
    return select(rows, row=F.struct(*map(column, rows.columns)), **columns)


def unwrap_rows(rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Restore the input of :func:`wrap_rows` and append result columns, which replace inputs of the same name."""
    result_columns = {name.rpartition(".")[2]: F.col(name) for name in names} | columns
    input_columns = [
        F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *input_columns, *(expr.alias(name) for name, expr in result_columns.items())
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row even if ``func`` references it inside a lambda."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def share(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` uniformly into ``num_buckets`` buckets. The assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def explode_range(count: Column | int) -> Column:
    """Explode the integers from 0 to ``count`` - 1, replicating a row to every :func:`share` bucket."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count) - 1))


def draw(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return share(1 << 53, *columns) / float(1 << 53)
