"""Expressions that reshape rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, stack


def explode_variants(variants: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Return a generator expression that expands each row into one row per variant.

    Each variant maps output column names to values, and all variants must share the same names and
    types. Plain strings and numbers are treated as literals. Unlike ``unpivot``, this can produce
    multiple value columns.
    """
    variants = list(variants)
    column_names = list(variants[0])
    values = (lit(variant[name]) for variant in variants for name in column_names)
    return stack(lit(len(variants)), *values).alias(*column_names)
