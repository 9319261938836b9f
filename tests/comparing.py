"""Helpers for comparing Spark results against a job's reference SQL or a test's expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from supplytrace.schema import STAGES, STOCK

# Datasets used for end-to-end job comparisons. Each has a fixture named ``<dataset>_dir``.
DATASETS = [
    "awkward",
    *[pytest.param(name, marks=pytest.mark.slow) for name in ("sample", "empty")],
]

TABLES = (
    *[stage.name for stage in STAGES],
    *[stage.raw_name for stage in STAGES],
    STOCK.name,
    "insumos",
    "ingest_state",
    "backfill_entregas",
)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def read_input_records(data_dir: str, table: str) -> list[dict]:
    """Read an input table as dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted


def assert_same_rows(found: Iterable[Sequence], wanted: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    found = sorted(found, key=_sort_key)
    wanted = sorted(wanted, key=_sort_key)
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"
    for actual_row, expected_row in zip(found, wanted, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _get_type_family(data_type: pa.DataType) -> str:
    """Return the type family, ignoring width. DuckDB widens integer sums to decimals with scale 0."""
    if pa.types.is_integer(data_type) or (
        pa.types.is_decimal(data_type) and not data_type.scale
    ):
        return "whole number"
    return "decimal" if pa.types.is_decimal(data_type) else str(data_type)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns, types and rows of ``sql`` run in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        expected = conn.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    actual = df.toArrow()
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        assert _get_type_family(actual_col.type) == _get_type_family(
            expected_col.type
        ), f"{name} is a {actual_col.type} instead of a {expected_col.type}"
        if not actual_col.equals(expected_col.cast(actual_col.type)):
            for actual_value, expected_value in zip(
                actual_col.to_pylist(), expected_col.to_pylist(), strict=True
            ):
                assert _values_match(
                    actual_value, expected_value
                ), f"{name} is {actual_value!r} instead of {expected_value!r}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating pushed filters or read schemas."""
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {result}", result=df
    ).first()[0]


def sum_plan_metric(
    df: DataFrame, operator: str, metric: str = "shuffleRecordsWritten"
) -> int:
    """Sum ``metric`` over all ``operator`` nodes in the executed plan. ``df`` must already have been collected."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith(operator):
            total += node.metrics().apply(metric).value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def list_parquet_files(folder: Path | str) -> list[Path]:
    """Recursively list the Parquet files under a local directory."""
    return sorted(
        path
        for path in Path(str(folder).removeprefix("file:")).rglob("*.parquet")
        if path.is_file()
    )


def assert_files_sorted(folder: Path | str, *columns: str) -> None:
    """Assert that ``folder`` contains Parquet files and that each is sorted by ``columns``."""
    assert list_parquet_files(folder)
    for path in list_parquet_files(folder):
        rows = _to_tuples(pq.ParquetFile(path).read(columns))
        assert rows == sorted(rows), path
