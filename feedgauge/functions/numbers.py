"""Ratios, rounding and quantiles of small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    floor,
    get,
    lit,
    rint,
    size,
    try_divide,
    when,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is zero or null."""
    return try_divide(numerator, denominator)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls with zero and cast to bigint."""
    return coalesce(column, lit(0)).cast("bigint")


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Set values within `tolerance` of zero to zero, removing floating-point noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return `part` as an integer percentage of `total`, rounding half to even."""
    return rint(safe_divide(part * 100, total)).cast("int")


def interpolated_quantile(sorted_values: Column, p: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    position = (size(sorted_values) - 1) * p
    lower = get(sorted_values, floor(position).cast("int"))
    upper = get(sorted_values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position - floor(position))
