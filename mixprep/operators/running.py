"""Running totals and maxima over a time series that is too large for one task.

A window partitioned by key alone would sort all of a key's rows in one task. Instead, rows are
windowed per key and hour, and only one summary row per hour is used to accumulate across hours.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit

from mixprep.functions.dates import epoch_hour
from mixprep.functions.numbers import zero_if_null


def with_prior_sum(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    row_filter: Column,
) -> DataFrame:
    """Add ``earlier_<column>``, the sum over all the key's earlier rows, then apply ``row_filter``.

    ``events`` has one row per key and ``time_column``, a ``timestamp_ntz``. An empty sum is 0.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return zero_if_null(left) + zero_if_null(right)

    return _with_prior_aggregate(
        events, keys, time_column, columns, F.sum, null_safe_add, row_filter
    )


def with_prior_max(
    events: DataFrame, keys: Sequence[str], time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``earlier_<column>``, the maximum over the key's earlier rows, or null if there are none.

    ``events`` has one row per key and ``time_column``, a ``timestamp_ntz``.
    """
    return _with_prior_aggregate(
        events, keys, time_column, columns, F.max, greatest, lit(True)
    )


def _with_prior_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    row_filter: Column,
) -> DataFrame:
    hour_keys = [*keys, "_hour"]
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_hours_window = (
        Window.partitionBy(*keys).orderBy("_hour").rowsBetween(*preceding_frame)
    )
    within_hour_window = (
        Window.partitionBy(*hour_keys)
        .orderBy(time_column)
        .rowsBetween(*preceding_frame)
    )

    bucketed = events.withColumn("_hour", epoch_hour(time_column))
    hourly = bucketed.groupBy(*hour_keys).agg(
        bool_or(row_filter).alias("_wanted"),
        *(aggregate(name).alias(name) for name in columns),
    )
    prior_hour_aggs = hourly.select(
        *hour_keys,
        "_wanted",
        *(
            aggregate(name).over(prior_hours_window).alias(f"_carried_{name}")
            for name in columns
        ),
    ).filter("_wanted")

    def prior_aggregate(name: str) -> Column:
        value = combine(
            col(f"_carried_{name}"), aggregate(name).over(within_hour_window)
        )
        return value.alias(f"earlier_{name}")

    joined = bucketed.join(prior_hour_aggs, hour_keys)
    return joined.select(*events.columns, *map(prior_aggregate, columns)).filter(
        row_filter
    )
