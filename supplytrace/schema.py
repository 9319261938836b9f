"""Schemas and table specs for the warehouse and the four supply chain stages."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BIGINT = LongType()
TIMESTAMP = TimestampType()
QUANTITY = DecimalType(12, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extended(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of a source table that is loaded into the warehouse.

    ``key`` is the primary key, ``cursor`` is the timestamp column that drives incremental loads,
    and the raw history is partitioned by the month of ``date``.
    """

    name: str
    schema: StructType
    key: str = "id"
    cursor: str = "updated_at"
    date: str = "fecha"

    def __str__(self) -> str:
        return self.name

    @property
    def columns(self) -> list[str]:
        """The source's column names, in order."""
        return self.schema.fieldNames()

    @property
    def content(self) -> list[str]:
        """The columns that a correction can change: all except the key and the cursor."""
        return [name for name in self.columns if name not in (self.key, self.cursor)]

    @property
    def version_order(self) -> tuple[str, str]:
        """The columns used to order row versions in the raw history."""
        return self.cursor, "_ingested_at"

    @property
    def raw_name(self) -> str:
        """The name of the raw history table."""
        return f"raw_{self.name}"

    @property
    def raw_schema(self) -> StructType:
        """The archive and raw history schema: quantities as doubles, plus ingestion metadata columns."""
        storage_types = {
            f.name: DoubleType() if f.dataType == QUANTITY else f.dataType
            for f in self.schema
        }
        return build_schema(**storage_types, _ingested_at=TIMESTAMP, _batch_id=TEXT)

    @cached_property
    def changes(self) -> TableSpec:
        """The spec of a snapshot table's change log: changed rows only, with a ``version`` per key."""
        return replace(
            self,
            name=f"{self.name}_changes",
            schema=extended(self.schema, version=BIGINT),
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Stage(TableSpec):
    """A source table for one supply chain stage, with its labels and column mappings for the marts."""

    label: str
    prefix: str
    document: str
    patient: str | None = None
    counterparty: str | None = None

    @property
    def quantity(self) -> str:
        """The column that holds this stage's total in the gap mart."""
        return f"qty_{self.prefix}"


def _build_movement_schema(*extra_columns: str) -> StructType:
    return build_schema(
        id=BIGINT,
        insumo_codigo=TEXT,
        insumo_nombre=TEXT,
        fecha=DateType(),
        cantidad=QUANTITY,
        unidad=TEXT,
        **dict.fromkeys(extra_columns, TEXT),
        updated_at=TIMESTAMP,
    )


PURCHASES = Stage(
    "compras",
    _build_movement_schema("proveedor", "nro_comprobante"),
    label="compra",
    prefix="compra",
    document="nro_comprobante",
    counterparty="proveedor",
)
DELIVERIES = Stage(
    "entregas_farmacia",
    _build_movement_schema("sector_destino", "nro_remito"),
    label="entrega_farmacia",
    prefix="entrega",
    document="nro_remito",
    counterparty="sector_destino",
)
CLINICAL = Stage(
    "hc_registros",
    _build_movement_schema("nro_historia", "profesional"),
    label="hc",
    prefix="hc",
    document="profesional",
    patient="nro_historia",
)
BILLING = Stage(
    "facturacion",
    _build_movement_schema("nro_factura", "obra_social"),
    label="facturacion",
    prefix="facturacion",
    document="nro_factura",
    counterparty="obra_social",
)
STAGES = (PURCHASES, DELIVERIES, CLINICAL, BILLING)

# The stock table is overwritten in place, so the snapshot time is its only timestamp.
STOCK = TableSpec(
    "existencias",
    build_schema(
        id=BIGINT,
        insumo_codigo=TEXT,
        sector=TEXT,
        asignado_a=TEXT,
        cantidad=QUANTITY,
        estado=TEXT,
        captured_at=TIMESTAMP,
    ),
    cursor="captured_at",
    date="captured_at",
)

# Every table that has an archive and a raw history.
HISTORY_TABLES = (*STAGES, STOCK, STOCK.changes)

CATALOG_SCHEMA = build_schema(codigo=TEXT, nombre=TEXT, unidad=TEXT, familia=TEXT)
EXPORT_SCHEMA = build_schema(
    **{name: BIGINT if name == "id" else TEXT for name in DELIVERIES.columns}
)
STATE_SCHEMA = build_schema(
    table_name=TEXT,
    watermark=TIMESTAMP,
    last_batch_id=TEXT,
    last_ingested_at=TIMESTAMP,
    rows_inserted=BIGINT,
)
ROW_COUNT_SCHEMA = build_schema(
    captured_at=TIMESTAMP, table_name=TEXT, row_count=BIGINT
)

# IDs are only unique within a table, so unioned tables need a composite key.
# The ID comes first because Spark sorts fastest when the leading column has high cardinality.
ROW_KEY = ("id", "table_name")
ITEM_MONTH_KEY = ("insumo_codigo", "periodo")

# Join key across stages: rows can refer to the same supply only if these columns match.
SUPPLY_MATCH_KEY = ("insumo_codigo", "cantidad")
