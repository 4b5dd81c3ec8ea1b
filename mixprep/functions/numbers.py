"""Logarithms, ratios and aggregates with well-defined results for null and degenerate input."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

from mixprep.vocabulary import LOG_OFFSET, MONEY_TOTAL_TYPE


def offset_log(value: Column, offset: float = LOG_OFFSET) -> Column:
    """Return ``ln(value + offset)``, or null if the value is null or negative."""
    number = value.cast("double")
    return when(number >= 0, log(number + offset))


def zero_guarded_log(value: Column) -> Column:
    """Return ``ln(value)``, mapping 0 to 0 and null or negative values to null."""
    number = value.cast("double")
    return when(number == 0, 0.0).otherwise(log(number))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, preserving the data type."""
    return when(F.abs(value.cast("double")) < float("inf"), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(value: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return zero_if_null(value).cast(MONEY_TOTAL_TYPE)


def total(value: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Aggregate function: like ``total``, but cast to ``MONEY_TOTAL_TYPE``."""
    return to_money(F.sum(value))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate function: Pearson correlation of two columns that are null on the same rows.

    Returns null if either column is constant. The check compares min and max, because a variance
    merged across partitions may not be exactly 0.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(both_vary, try_divide(covar_pop(x, y), stddev_product))


def center_by_group(value: Column, window: WindowSpec) -> Column:
    """Subtract the group mean from the value. The result is exactly 0 for a constant group."""
    group_min = F.min(value).over(window)
    is_constant = group_min == F.max(value).over(window)
    return value - when(is_constant, group_min).otherwise(avg(value).over(window))
