"""Summarize a set of integer keys as a few range predicates that scans can use for data skipping."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

MAX_RANGES = 64

# The key range is split into this many bins, and only each bin's min and max are collected.
_NUM_BINS = 4_096


def build_range_filter(
    keys: DataFrame, column: str, min_key: int, max_key: int, key_count: int
) -> Column:
    """Build a predicate that matches every key in ``column`` but excludes the widest gaps.

    This keeps the filter selective when a few old keys are mixed in with many recent ones.
    """
    bounds, bin_width = [min_key, max_key], (max_key - min_key) // _NUM_BINS + 1
    if max_key - min_key > 2 * key_count:
        bin_bounds = keys.groupBy(expr(f"`{column}` DIV {bin_width}")).agg(
            F.min(column), F.max(column)
        )
        gaps = (
            (end, start)
            for (*_, end), (_, start, _) in pairwise(sorted(bin_bounds.collect()))
        )
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        bounds += [
            bound
            for end, start in widest_gaps
            if start - end > bin_width
            for bound in (end, start)
        ]
        bounds.sort()
    return reduce(
        or_,
        (
            col(column).between(*key_range)
            for key_range in zip(bounds[::2], bounds[1::2])
        ),
    )
