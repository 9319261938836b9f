"""Builders for small test tables. All values, including chart numbers and names, are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplytrace.functions.dates import utc
from supplytrace.schema import (
    CATALOG_SCHEMA,
    EXPORT_SCHEMA,
    QUANTITY,
    STAGES,
    STATE_SCHEMA,
    STOCK,
    TEXT,
)

SCHEMAS = {
    **{stage.name: stage.schema for stage in STAGES},
    **{stage.raw_name: stage.raw_schema for stage in STAGES},
    STOCK.name: STOCK.schema,
    "insumos": CATALOG_SCHEMA,
    "ingest_state": STATE_SCHEMA,
    "backfill_entregas": EXPORT_SCHEMA,
}


def hour(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` hours after the start of 2026."""
    return utc(2026, 1, 1) + timedelta(hours=offset)


def day(offset: int) -> date:
    """Return the date ``offset`` days after the start of 2026."""
    return date(2026, 1, 1) + timedelta(days=offset)


DEFAULTS = {
    "insumo_codigo": "GAUZE",
    "fecha": day(0),
    "cantidad": 1,
    "updated_at": hour(0),
    "_ingested_at": hour(1),
    "rows_inserted": 0,
}


def _to_arrow_table(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Missing ids use the 1-based row number; other missing columns use a default or ''."""
    rows = []
    for row_number, record in enumerate(records, start=1):
        row = (
            dict.fromkeys(schema.names, "")
            | DEFAULTS
            | {"id": row_number}
            | dict(record)
        )
        if (
            "cantidad" in schema.names
            and row["cantidad"] is not None
            and schema["cantidad"].dataType != TEXT
        ):
            row["cantidad"] = (
                Decimal if schema["cantidad"].dataType == QUANTITY else float
            )(str(row["cantidad"]))
        rows.append(row)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from partial records, filling missing columns with defaults."""
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables into ``folder``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def inject_task_failure(df: DataFrame, condition: str) -> DataFrame:
    """Return ``df`` with an expression that fails any task evaluating a row that matches ``condition``."""
    return df.withColumn(
        "unidad",
        F.when(F.expr(condition), F.raise_error("made to fail")).otherwise(
            F.col("unidad")
        ),
    )


def crash(*arguments: object, **keywords: object) -> None:
    """Simulate a process crash when patched in for a pipeline step."""
    raise SystemExit("made to crash")
