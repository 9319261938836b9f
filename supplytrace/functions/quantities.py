"""Exact arithmetic for quantities, with conversion to double for output.

In floating point, 0.10 + 0.20 - 0.30 is not 0, and a sum depends on how the rows were partitioned.
Either could change a gap's classification, so totals are cast to double only in final results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DecimalType

from supplytrace.schema import QUANTITY

TOTAL_TYPE = DecimalType(28, 2)

# Maximum absolute difference at which two totals are considered equal.
TOLERANCE = 0.001

# Half of the 40 bits needed to store a quantity as integer hundredths.
HALF_BITS = 20


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_decimal(quantity: Column | str = "cantidad") -> Column:
    """Cast a quantity stored as a decimal or a double to the ``QUANTITY`` decimal type."""
    return _to_column(quantity).cast(QUANTITY)


def hundredths(quantity: Column | str = "cantidad") -> Column:
    """Convert a quantity to integer hundredths."""
    return F.rint(_to_column(quantity).cast("double") * 100).cast("long")


def total(quantity: Column | str = "cantidad", where: Column | None = None) -> Column:
    """Return the exact decimal sum of a quantity over rows matching ``where``, or 0 if there are none.

    The high and low bits of the integer hundredths are summed as separate 64-bit integers. This is twice as
    fast as summing wide decimals, and supports eight trillion maximum-quantity rows per group without overflow.
    """
    scaled = (
        hundredths(quantity) if where is None else F.when(where, hundredths(quantity))
    )
    high_sum = F.sum(F.shiftright(scaled, HALF_BITS)).cast(DecimalType(19, 0))
    low_sum = F.sum(scaled.bitwiseAND(2**HALF_BITS - 1))
    return F.coalesce((high_sum * 2**HALF_BITS + low_sum) / 100, F.lit(0)).cast(
        TOTAL_TYPE
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles, returning 0 when the denominator is 0."""
    dividend = _to_column(numerator)
    divisor = _to_column(denominator)
    return F.when(divisor == 0, 0.0).otherwise(
        dividend.cast("double") / divisor.cast("double")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column of a final result to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
