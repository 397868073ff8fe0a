"""Exact arithmetic on monetary amounts.

Amounts stay decimals from parsing to the final projection, so totals do not depend on
partitioning and means that end in half a cent round deterministically.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    floor,
    lit,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

BIGINT_DIGITS = 19
MAX_PRECISION = 38

_MIN_ADJUSTED_SCALE = 6


def to_decimal(number: float | Decimal) -> Decimal:
    """Convert a number such as 0.1 to a Decimal without floating-point representation error."""
    return Decimal(str(number))


def from_minor_units(
    units: Column, scale: int = 2, precision: int = BIGINT_DIGITS
) -> Column:
    """Convert an integer number of cents (or other minor units) to a decimal amount."""
    precision = min(precision, BIGINT_DIGITS)
    amount = units.cast(DecimalType(precision, 0)) * Decimal(1).scaleb(-scale)
    return amount.cast(DecimalType(max(precision, scale), scale))


def multiply_exact(amount: Column, scale: int, factor: Column | int) -> Column:
    """Multiply a decimal amount of the given scale by an integer without rounding.

    Spark may round a product to scale 6, so amounts with a larger scale are multiplied in minor
    units.
    """
    if scale <= _MIN_ADJUSTED_SCALE:
        return amount * factor
    units = (amount * Decimal(10**scale)).cast(DecimalType(MAX_PRECISION, 0)) * factor
    scientific_notation = concat(units.cast("string"), lit(f"E-{scale}"))
    return scientific_notation.cast(DecimalType(MAX_PRECISION, scale))


def mean_amount(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to the cent, half away from zero; null if `count` is zero.

    Integer division keeps this exact. Decimal division would first round the quotient to a fixed
    scale, which can create a false half-cent tie when the count is very large. Digits beyond the
    third decimal place cannot affect the result and are truncated before Spark can round them.
    """
    cents = call_function(
        "div", floor(F.abs(total), 3) * 200 + count, nullifzero(count) * 2
    )
    return from_minor_units(when(total < 0, -cents).otherwise(cents))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return zeroifnull(F.sum(value))


def percent_of(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is zero."""
    return try_divide((part * 100).cast("double"), whole.cast("double"))


def change_exceeds_limit(
    current: Column, previous: Column, limit_percent: float
) -> Column:
    """Return whether the absolute percentage change exceeds the limit; false if it is undefined.

    The comparison avoids division, so a change exactly at the limit is never flagged.
    """
    exceeds_limit = F.abs(current - previous) * 100 > F.abs(previous) * to_decimal(
        limit_percent
    )
    return coalesce(exceeds_limit & (previous != 0), lit(False))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for consumers that expect floating point."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
