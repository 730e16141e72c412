"""Sums, ratios and numeric parsing with explicit null and zero handling."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.columns import ColumnOrName, as_column

_BILLION = 1e9
_MAX_EXACT_UNITS = 2**53 / _BILLION
_INTEGER_PATTERN = r"^-?\d+\z"
_DECIMAL_PATTERN = r"^-?(?:\d+\.?\d*|\.\d+)\z"


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts to nine decimal places, independent of row order. Return null if there are no values.

    Floating-point sums depend on partitioning, and rounding error keeps a credit from exactly
    offsetting its charges. Integer values add exactly, so whole units and billionths are summed
    separately. Unlike a high-precision decimal, this uses primitive arithmetic and accepts any amount.
    """
    return money_from_parts(*map(F.sum, split_money(amount)))


def split_money(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split an amount into whole units and whole billionths."""
    amount = as_column(amount)
    units = F.rint(amount)
    return units, F.rint((amount - units) * _BILLION)


def money_from_parts(units: Column, billionths: Column) -> Column:
    """Reconstruct an amount from the summed components of :func:`split_money`."""
    # A single division gives the double nearest to the decimal total, as long as its numerator is exact.
    precise_total = F.when(
        F.abs(units) < _MAX_EXACT_UNITS, (units * _BILLION + billionths) / _BILLION
    )
    return precise_total.otherwise(units + billionths / _BILLION)


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum amounts like :func:`money_sum`, but return 0 if there are no values."""
    return zero_if_null(money_sum(amount))


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(col, F.lit(0))


def totals(*col_names: str) -> list[Column]:
    """Sum each count column, keeping its name and treating nulls as 0."""
    return [zero_if_null(F.sum(name)).alias(name) for name in col_names]


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each count column, keeping its name. The sum is null if there are no non-null values."""
    return [F.sum(name).alias(name) for name in col_names]


def strict_sum(
    col: ColumnOrName, sum_func: Callable[[ColumnOrName], Column] = F.sum
) -> Column:
    """Sum a column, returning null if any value is null so that missing data is visible in the report."""
    return F.when(F.count(col) == F.count("*"), sum_func(col))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 when the denominator is zero."""
    return F.when(as_column(denominator) == 0, 0.0).otherwise(
        F.try_divide(numerator, denominator)
    )


def clamp(col: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a non-null column to the range ``[lower, upper]``."""
    return F.least(F.greatest(col, F.lit(lower)), F.lit(upper))


def parse_count(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as a bigint. Any other input returns null."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double. Any other input, such as ``NA`` or ``1,200``, returns null."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
