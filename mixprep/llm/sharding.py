"""Hilbert-curve sharding, so that a filter on any of several columns can skip most files.

Each dimension is quantised into equal-frequency cells. Rows are sorted by their cell's Hilbert
index, which keeps neighbouring cells together, and then split into contiguous ranges.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, call_function, col, lit, struct, to_json

from mixprep.llm.ordering import (
    lookup_literal,
    bisect_boundaries,
    unique_column_name,
    with_running_totals,
)
from mixprep.session import materialize

MAX_BITS = 16


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return each point's Hilbert index, given one array of ``bits``-bit cells per dimension.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [np.array(axis, np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are a Gray code; decode by XORing each with the last output bit.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def quantise_by_rank(df: DataFrame, column: str, bits: int) -> Column:
    """Map each value to one of ``2**bits`` cells by its exact midrank over all rows.

    Supports any sortable type, and nulls sort first. Only the cell boundaries are collected.
    """
    value = struct(col(column).alias("value"))
    counts = materialize(df.groupBy(value.alias("key")).count())
    ranked_df, totals = with_running_totals(counts, ["key"], {"before": col("count")})
    cell = _mul_div(2 * col("before") + col("count"), 1 << bits, 2 * totals["before"])
    cell_minimums = sorted(ranked_df.groupBy(cell).agg(to_json(F.min("key"))).collect())
    boundaries = [boundary for _, boundary in cell_minimums[1:]]
    bucket_index = bisect_boundaries(value, boundaries, counts.schema["key"].dataType)
    return lookup_literal([cell_id for cell_id, _ in cell_minimums], bucket_index)


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    bits: int = 8,
    id_column: str = "doc_id",
    load: Column | None = None,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (from 0) and ``slot`` (consecutive from 0 within the shard).

    All rows are preserved. Nulls sort first in each dimension. Rows in the same cell are ordered by
    id, nulls first, and a skewed cell can be split across shards like any other range of the curve.
    Duplicate rows get consecutive slots. With fewer rows than shards, some shards are empty. Other
    columns are shuffled once and never inspected, regardless of their size. Existing columns with
    the output names are replaced.

    Args:
        df: Rows to shard.
        dimensions: Columns that readers will filter on.
        num_shards: Number of shards.
        size: Positive integer row weight, such as bytes. Each shard's total then differs from an
            even split by less than the largest row. If omitted, shard row counts differ by at
            most one.
        bits: Each dimension has ``2**bits`` cells.
        id_column: Tie-breaker for rows in the same cell.
        load: Estimated bytes per row, defaulting to ``size``. Only used to balance tasks, which
            matters when a dimension clusters the large rows together.
    """
    if (
        num_shards < 1
        or not 1 <= bits <= MAX_BITS
        or not 1 <= len(dimensions) * bits <= 63
    ):
        raise ValueError(
            f"Need a shard, 1 to {MAX_BITS} bits a dimension and 1 to 63 bits in all"
        )

    @arrow_udf("bigint")
    def curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in cells], bits))

    cells = [quantise_by_rank(df, dimension, bits) for dimension in dimensions]
    rank_col = unique_column_name(df, "rank")
    weight_col = unique_column_name(df, "weight")
    ordered_df, totals = with_running_totals(
        df.withColumn("curve_index", curve_index(*cells)),
        ["curve_index", id_column],
        {rank_col: lit(1)} if size is None else {rank_col: lit(1), weight_col: size},
        size if load is None else load,
    )
    split_col = rank_col if size is None else weight_col
    sharded_df = ordered_df.withColumn(
        "shard", _mul_div(col(split_col), num_shards, totals[split_col]).cast("int")
    )
    if size is None:
        first_ranks = [
            -(-shard * totals[rank_col] // num_shards) for shard in range(num_shards)
        ]
    else:
        min_rank_by_shard = dict(
            sharded_df.groupBy("shard").agg(F.min(rank_col)).collect()
        )
        first_ranks = [min_rank_by_shard.get(shard, 0) for shard in range(num_shards)]
    slot = col(rank_col) - lookup_literal(first_ranks, col("shard"))
    return sharded_df.withColumn("slot", slot).drop(rank_col, weight_col)


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write ``assign_hilbert_shards`` output to a new directory, with each shard's bounding box."""
    spark = sharded_df.sparkSession
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(f"{path}/rows", partitionBy="shard", compression="zstd")
    bounding_boxes = (
        _read_stored_rows(spark, path)
        .groupBy("shard")
        .agg(
            struct(*(F.min(name).alias(name) for name in dimensions)).alias("low"),
            struct(*(F.max(name).alias(name) for name in dimensions)).alias("high"),
        )
    )
    bounding_boxes.write.parquet(f"{path}/boxes")


def find_overlapping_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the ids of the stored shards that may contain rows within the inclusive ``bounds``."""
    bounding_boxes = spark.read.parquet(f"{path}/boxes")
    for name, (low, high) in bounds.items():
        bounding_boxes = bounding_boxes.filter(
            (col("low")[name] <= high) & (col("high")[name] >= low)
        )
    return sorted(shard for (shard,) in bounding_boxes.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple[Any, Any]] | None = None
) -> DataFrame:
    """Read the stored rows, optionally filtering to ``bounds`` and pruning shards outside them."""
    df = _read_stored_rows(spark, path)
    if bounds:
        df = df.filter(col("shard").isin(find_overlapping_shards(spark, path, bounds)))
        for name, (low, high) in bounds.items():
            df = df.filter(col(name).between(low, high))
    return df


def _read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )


def _mul_div(value: Column, multiplier: int, divisor: int) -> Column:
    """Compute ``value * multiplier // divisor`` without overflow."""
    return call_function(
        "div", value.cast("decimal(20,0)") * multiplier, lit(max(divisor, 1))
    )
