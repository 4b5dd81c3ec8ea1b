"""Globally ordered operations that stay distributed across all partitions.

Rows are range-partitioned using boundaries that are literals in the query plan. A retried task
therefore sends every row to the same partition, and rows are shuffled only once.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    rand,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from mixprep.session import get_fixed_partition_count, materialize

# Sampled keys per range. The sample affects only how balanced the ranges are, never the results.
_SAMPLES_PER_RANGE = 48


class KeyRanges:
    """Key ranges over the ``order`` columns, balanced by ``load``, at most one per shuffle partition.

    ``load`` is a positive per-row weight, such as the size in bytes, and is uniform by default.
    Nulls sort first. Rows with equal keys share a range; ``with_range_partition_id`` splits them
    when needed.

    Attributes:
        count: The number of ranges.
        index: The expression for a row's zero-based range index.
        crowded: Whether any key is skewed, meaning its load exceeds that of an average range.
    """

    def __init__(
        self, df: DataFrame, order: Sequence[str], load: Column | None = None
    ) -> None:
        num_partitions = get_fixed_partition_count(df.sparkSession)
        sample_size = num_partitions * _SAMPLES_PER_RANGE
        load = lit(1 if load is None else load).alias("load")
        keys = df.select(struct(*order).alias("key"), load)
        (total_load,) = keys.agg(F.sum("load")).first()
        random_threshold = rand(seed=0) * max((total_load or 0) // sample_size, 1)
        sampled_df = (
            keys.filter(random_threshold < col("load"))
            .orderBy("key")
            .limit(4 * sample_size)
        )
        sample = [key for (key,) in sampled_df.select(to_json("key")).collect()]
        starts = [
            sample[len(sample) * i // num_partitions]
            for i in range(num_partitions)
            if sample
        ]
        boundaries = list(dict.fromkeys(starts))[1:]
        self.count = len(boundaries) + 1
        self.index = bisect_boundaries(
            struct(*order), boundaries, keys.schema["key"].dataType
        )
        self.crowded = max(Counter(sample).values(), default=0) > _SAMPLES_PER_RANGE


def with_range_partition_id(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    load: Column | None = None,
    tie_order: Sequence[Column] = (),
) -> tuple[DataFrame, int]:
    """Add each row's ``KeyRanges`` index as ``output_col``, and also return the number of ranges.

    Skewed keys are split by ``tie_order`` and then by row id, which separates even identical rows.
    Only in that case are the rows materialized first, so that a retried task sees the same ids.
    """
    ranges = KeyRanges(df, order, load)
    tiebreak_col = unique_column_name(df, f"{output_col}_tie")
    if ranges.crowded:
        row_id = monotonically_increasing_id()
        df = materialize(df.withColumn(tiebreak_col, struct(*tie_order, row_id)))
        ranges = KeyRanges(df, [*order, tiebreak_col], load)
    return df.withColumn(output_col, ranges.index).drop(tiebreak_col), ranges.count


def bisect_boundaries(
    key: Column, boundaries: Sequence[str], key_type: DataType
) -> Column:
    """Count the sorted, JSON-encoded ``boundaries`` that are at most ``key``, using binary search."""
    boundary_array = from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(key_type))
    steps = [1 << bit for bit in reversed(range(max(len(boundaries).bit_length(), 1)))]

    def advance(pos: Column, step: Column) -> Column:
        return when(get(boundary_array, pos + step - 1) <= key, pos + step).otherwise(
            pos
        )

    return aggregate(lit(steps), lit(0), advance)


def lookup_literal(values: Sequence[int], index: Column) -> Column:
    """Return the element at ``index`` in a literal array of integers."""
    return get(from_json(lit(str(list(values))), "array<bigint>"), index)


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    weights: Mapping[str, Column],
    load: Column | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each named integer weight, and also return the grand totals.

    ``df`` is evaluated several times, but only the last evaluation reads all columns. The result is
    sorted by ``order`` within and across partitions, which ``with_range_partition_id`` balances by
    ``load``. The order of tied rows is unspecified.
    """
    range_col = unique_column_name(df, "key_range")
    df, num_ranges = with_range_partition_id(df, range_col, order, load)
    sums = df.groupBy(range_col).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    range_sums = {row[range_col]: row for row in sums.collect()}

    window = (
        Window.partitionBy(range_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns, totals = {}, {}
    for name, weight in weights.items():
        offsets = [0]
        for index in range(num_ranges):
            offsets.append(
                offsets[-1]
                + (range_sums[index][name] or 0 if index in range_sums else 0)
            )
        local_sum = coalesce(F.sum(weight).over(window), lit(0))
        columns[name], totals[name] = (
            lookup_literal(offsets, col(range_col)) + local_sum,
            offsets[-1],
        )
    return (
        df.repartitionById(num_ranges, range_col).withColumns(columns).drop(range_col),
        totals,
    )


def with_previous_row(
    df: DataFrame,
    key: str,
    tie_order: Column,
    add_columns: Callable[[DataFrame], DataFrame],
    lag_columns: Mapping[str, str],
) -> DataFrame:
    """Add columns from the previous row in global order. The first row wraps around to the last.

    Rows are shuffled once. Each range's last row is replicated to the next non-empty range, where
    it serves as the predecessor of the first row.

    Args:
        df: The input rows, which must not have columns named ``run`` or ``on_loan``.
        key: The column to sort by, ascending with nulls first.
        tie_order: The tiebreaker for rows with the same key.
        add_columns: Adds columns after the shuffle, so they are computed once and never shuffled.
        lag_columns: Maps each output column name to its source column in the previous row.
    """
    df, num_ranges = with_range_partition_id(df, "run", [key], tie_order=[tie_order])
    key_struct = struct(key)
    max_keys = dict(df.groupBy("run").agg(to_json(F.max(key_struct))).collect())
    max_keys_json = ",".join(max_keys.get(i, "null") for i in range(num_ranges))
    range_ends = from_json(lit(f"[{max_keys_json}]"), ArrayType(df.select(key).schema))
    replica_flags = when(
        key_struct == get(range_ends, "run"), lit([False, True])
    ).otherwise(lit([False]))

    nonempty_ranges = sorted(max_keys)
    next_range = dict(zip(nonempty_ranges, nonempty_ranges[1:] + nonempty_ranges[:1]))
    target_range = lookup_literal(
        [next_range.get(i, i) for i in range(num_ranges)], col("run")
    )
    replicated_df = df.withColumn("on_loan", explode(replica_flags)).withColumn(
        "run", when(col("on_loan"), target_range.cast("int")).otherwise(col("run"))
    )
    desc_window = Window.partitionBy("run").orderBy(
        "on_loan", desc(key), tie_order.desc()
    )
    previous_values = {
        name: lead(source).over(desc_window) for name, source in lag_columns.items()
    }
    lagged_df = add_columns(
        replicated_df.repartitionById(num_ranges, "run")
    ).withColumns(previous_values)
    return lagged_df.filter(~col("on_loan")).drop("run", "on_loan")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
