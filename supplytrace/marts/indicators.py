"""The indicator mart: the monthly share of delivered quantity recorded by downstream stages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from supplytrace.functions.quantities import TOTAL_TYPE, safe_divide
from supplytrace.marts.gaps import QUANTITY_COLUMNS
from supplytrace.schema import BILLING, CLINICAL, DELIVERIES, Stage


@dataclass(frozen=True)
class Indicator:
    """A ratio of two stage totals, with the definition displayed alongside its value."""

    name: str
    numerator: Stage
    denominator: Stage
    definition: str

    @property
    def value(self) -> Column:
        """The ratio of the two ``qty_`` columns. It is 0 when there are no deliveries and may exceed 1."""
        return safe_divide(self.numerator.quantity, self.denominator.quantity)


# Published indicators and their dashboard descriptions.
INDICATORS = (
    Indicator(
        "cobertura_hc",
        CLINICAL,
        DELIVERIES,
        "Proporción de cantidad entregada por Farmacia que tiene registro en Historia Clínica. "
        "Hueco de captura, no necesariamente pérdida física.",
    ),
    Indicator(
        "cobertura_facturacion",
        BILLING,
        DELIVERIES,
        "Proporción de cantidad entregada por Farmacia que tiene registro de facturación.",
    ),
)


def with_coverage(totals: DataFrame) -> DataFrame:
    """Add one column per indicator to a table of stage totals."""
    return totals.withColumns(
        {indicator.name: indicator.value for indicator in INDICATORS}
    )


def build_indicators(
    totals: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Build one row per indicator and month in a single pass over the gap mart or any other monthly totals."""
    monthly_totals = totals.groupBy("periodo").agg(
        *[
            F.sum(F.col(name).cast(TOTAL_TYPE)).cast("double").alias(name)
            for name in QUANTITY_COLUMNS
        ]
    )
    indicator_structs = [
        F.struct(
            F.lit(indicator.name).alias("indicador"),
            "periodo",
            F.col(indicator.numerator.quantity).alias("numerador"),
            F.col(indicator.denominator.quantity).alias("denominador"),
            indicator.value.alias("valor"),
            F.lit(indicator.definition).alias("definicion"),
        )
        for indicator in indicators
    ]
    return monthly_totals.select(F.inline(F.array(*indicator_structs)))
