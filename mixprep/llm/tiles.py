"""Pairwise comparison of rows within buckets whose sizes may be heavily skewed.

Each ``probing`` row is compared with each ``stored`` row in its bucket. An oversized bucket is
split into a grid of bounded-size tiles, with each pair falling in exactly one tile. Tasks compare
a tile's pairs in NumPy and emit only a summary, so the pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from mixprep.operators.joins import broadcast_if_small
from mixprep.session import get_fixed_partition_count, materialize

# Takes a batch of complete tiles and the offsets of the tile boundaries.
TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def map_tiles(
    rows: DataFrame,
    bucket: Sequence[str],
    member: str,
    tile_rows: int,
    compare: TileFunction,
    schema: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply ``compare`` to all tiles.

    Args:
        rows: Input with boolean ``stored`` and ``probing`` columns; both may be true for a row.
        bucket: Non-null key columns. Only rows with equal keys are compared.
        member: Column that identifies a row within its bucket.
        tile_rows: Approximate maximum number of rows per side (stored and probing) in a tile.
        compare: Function that maps tiles to output rows.
        schema: Schema of the output rows.
        census: Weighted sample for estimating bucket sizes, where each row represents ``weight``
            input rows. If omitted, ``rows`` is evaluated twice. It never affects which pairs are
            compared.
    """
    keys = [*bucket, "tile"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in _align_batches_to_groups(batches, keys):
            yield from compare(tiles, offsets)

    tiled = with_tile_id(rows, bucket, member, tile_rows, census)
    partitioned = tiled.repartition(get_fixed_partition_count(rows.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(compare_partition, schema)


def with_tile_id(
    rows: DataFrame,
    bucket: Sequence[str],
    member: str,
    tile_rows: int,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a ``tile`` column, replicating rows of oversized buckets across a grid row or column."""
    census = rows.withColumn("weight", lit(1)) if census is None else census
    grid_sizes = census.groupBy(*bucket).agg(
        ceil(F.sum(col("stored").cast("int") * col("weight")) / tile_rows).alias(
            "lines"
        ),
        ceil(F.sum(col("probing").cast("int") * col("weight")) / tile_rows).alias(
            "columns"
        ),
    )
    oversized_buckets = broadcast_if_small(
        materialize(grid_sizes.filter(greatest("lines", "columns") > 1))
    )
    grid_height, grid_width = (greatest(name, lit(1)) for name in ("lines", "columns"))
    grid_row, grid_col = (
        pmod(xxhash64(member), size) for size in (grid_height, grid_width)
    )

    def build_assignment(
        tile: Column, stored: Column | bool, probing: Column | bool
    ) -> Column:
        flags = lit(stored).alias("stored"), lit(probing).alias("probing")
        return struct(tile.cast("bigint").alias("tile"), *flags)

    stored_tiles = transform(
        sequence(lit(0), grid_width - 1),
        lambda i: build_assignment(grid_row * grid_width + i, col("stored"), False),
    )
    probing_tiles = transform(
        sequence(lit(0), grid_height - 1),
        lambda i: build_assignment(i * grid_width + grid_col, False, col("probing")),
    )
    single_tile = array(build_assignment(lit(0), col("stored"), col("probing")))
    assignments = when(isnull("lines"), single_tile).otherwise(
        concat(stored_tiles, probing_tiles)
    )
    passthrough_cols = [
        name for name in rows.columns if name not in ("stored", "probing")
    ]
    tiled = rows.join(oversized_buckets, list(bucket), "left").select(
        *passthrough_cols, inline(assignments)
    )
    return tiled.filter(col("stored") | col("probing"))


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so no group spans two batches, yielding each with its group offsets."""
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        key_changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
        is_boundary = np.any(
            [change.to_numpy(zero_copy_only=False) for change in key_changes], axis=0
        )
        offsets = np.concatenate([[0], np.flatnonzero(is_boundary) + 1])
        pending_group = batch.slice(offsets[-1])
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
