"""Expressions for the cost, impressions and TV categories of an airing.

The categories are neither mutually exclusive nor exhaustive, so each has its own predicate.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from mixprep.vocabulary import NAMED_PLACEMENTS


@cache
def effective_cost() -> Column:
    """Return the cost, falling back to the estimate if it is exactly 0. A null cost stays null."""
    cost = col("airing_cost")
    return when(cost == 0, col("airing_estimated_value")).otherwise(cost)


def airing_measure(measure: str) -> Column:
    """Return the column to aggregate for ``measure``: impressions or effective cost."""
    return col("impressions") if measure == "impressions" else effective_cost()


def flag_is_set(flag_col: str, strict: bool = False) -> Column:
    """Check whether a flag is non-zero, or exactly 1 if ``strict``. A null flag yields null."""
    return col(flag_col) == 1 if strict else col(flag_col) != 0


def is_satellite() -> Column:
    """Match satellite placements that are not flagged for programme analysis."""
    return (col("placement_type") == "Satellite") & (col("program_analysis") == 0)


def is_national() -> Column:
    """Match unflagged airings whose placement is null or not in ``NAMED_PLACEMENTS``."""
    placement = col("placement_type")
    unflagged = (col("local_cover_up") == 0) & (col("program_analysis") == 0)
    return unflagged & (placement.isNull() | ~placement.isin(*NAMED_PLACEMENTS))


@cache
def category_rules(strict_flags: bool = False) -> Mapping[str, Column]:
    """Return the predicate for each category, in matrix column order."""
    return {
        "local_cover_up": flag_is_set("local_cover_up", strict_flags),
        "program": flag_is_set("program_analysis", strict_flags),
        "satellite_variable": is_satellite(),
        "national": is_national(),
    }


@cache
def category_count() -> Column:
    """Count the categories an airing belongs to: 0, 1 or 2."""
    return sum(when(rule, 1).otherwise(0) for rule in category_rules().values())


@cache
def category_sums(
    measure: str, strict_flags: bool = False, suffix: str = ""
) -> tuple[Column, ...]:
    """Return one conditional sum per category, so all four take a single pass over the airing log.

    A sum is null if the category has no airings, and 0 if all of its airings have null values.
    """
    value = coalesce(airing_measure(measure), lit(0))
    return tuple(
        F.sum(when(rule, value)).alias(category + suffix)
        for category, rule in category_rules(strict_flags).items()
    )
