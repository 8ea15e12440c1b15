"""Exact arithmetic on counts and money. Results are cast to double only for output."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    try_mod,
)
from pyspark.sql.types import DecimalType

# Wide enough for any sum of amounts, with spare precision to scale it without losing cents.
TOTAL_TYPE = "decimal(28,2)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike `/` never converts to double."""
    return call_function("div", dividend, lit(divisor))


def ratio(numerator: Column, denominator: Column | int, places: int = 2) -> Column:
    """Return the exact quotient rounded once, half away from zero, or null for a zero denominator.

    Spark's division and `avg` round before `round` does; double rounding can change the last digit.
    """
    scaled_dividend = numerator.cast(TOTAL_TYPE) * 10 ** (places + 1)
    divisor = lit(denominator).cast(TOTAL_TYPE)
    # Truncate to one extra decimal place to keep the rounding digit. `integer_divide` would
    # overflow beyond 64 bits.
    truncated = try_divide(scaled_dividend - try_mod(scaled_dividend, divisor), divisor)
    return F.round(truncated * lit(Decimal(1).scaleb(-places - 1)), places)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, to two decimal places."""
    return ratio(part * 100, total)


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `current`, to two decimal places."""
    return percent(current - previous, previous)


def exact_mean(values: Column | str, places: int = 2) -> Column:
    """Return an aggregate expression for the mean of the non-null values, rounded once."""
    return ratio(F.sum(values), count(values), places)


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return cents * lit(Decimal("0.01"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double, which every consumer can read."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
