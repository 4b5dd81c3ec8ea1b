"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Pieces are hash-partitioned into pools of bounded size, each a representative sample of the lengths.
Every pool is packed by several ``grouping_ga`` islands. Each island runs an epoch as one Spark
group, and between epochs a shuffle migrates its best packing to the next island in the ring.
Finally, the least-filled sequences of neighbouring pools are repacked together. The search needs
only the piece lengths.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from mixprep.llm.batches import (
    build_list_array,
    flatten_lists,
    map_text_batches,
    lengths_to_offsets,
)
from mixprep.llm.grouping_ga import Island, repack_emptiest_bins
from mixprep.llm.tokens import ENCODE_SLICE_BYTES, load_library_encoder, little_endian
from mixprep.operators.joins import find_skewed_keys, with_salt
from mixprep.session import get_fixed_partition_count, materialize

_POPULATION_SCHEMA = (
    "pool int, island int, lengths array<int>, bins array<int>, cost double"
)
_LAYOUT_SCHEMA = (
    "pool int, sequence_ids array<bigint>, offsets array<int>, mixed array<boolean>"
)

# The number of pools that are repacked together, and the number of sequences repacked per pool.
_NEIGHBOURS = 128
_LEFTOVERS_PER_POOL = 8

# Packing a piece costs about as much as joining a row with this many others.
_SEARCH_WEIGHT = 1_000


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm settings. The result is never worse than best-fit decreasing in each pool.

    Attributes:
        pool_pieces: The approximate number of pieces per pool, which bounds task memory.
        islands: The number of populations per pool.
        epochs: The number of evolution rounds, with a migration between rounds.
        population: The number of packings each island keeps.
        offspring: The number of crossovers per island per epoch.
        seed: The random seed, which makes task retries deterministic.
    """

    pool_pieces: int = 4_096
    islands: int = 3
    epochs: int = 3
    population: int = 6
    offspring: int = 40
    seed: int = 0


def split_into_pieces(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).

    Each document is encoded in full and followed by ``end_id``; a null or empty text yields only
    ``end_id``. When a document is split, the first piece holds the remainder and the rest are full.
    Null ids and duplicate rows are processed like any other row. Other columns are ignored.
    """
    get_encoder = load_library_encoder(documents.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = get_encoder()(texts, end_id)
        return [little_endian(ids), ids.value_lengths().cast(pa.int64())]

    texts = documents.select("doc_id", "text")
    encoded = map_text_batches(
        texts, "ids binary, total bigint", encode, False, ENCODE_SLICE_BYTES
    )
    last_piece = floor((col("total") - 1) / capacity)
    pieces = encoded.withColumn(
        "piece", explode(sequence(lit(0), last_piece.cast("int")))
    )
    stop = col("total") - (last_piece - col("piece")) * capacity
    start = greatest(stop - capacity, lit(0))
    ids = substr("ids", (4 * start + 1).cast("int"), (4 * (stop - start)).cast("int"))
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (stop - start).alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, settings: EvolutionSettings = EvolutionSettings()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, is assigned exactly once. Pieces fill a sequence contiguously
    from offset 0, up to ``capacity``. Pieces of equal length are ordered by id. The result does not
    depend on the input partitioning. Empty input gives empty output, and a length outside 1 to
    ``capacity`` raises ``ValueError``.
    """
    return _assign_sequences(pieces, capacity, settings).select(
        "row.*", "sequence_id", "offset"
    )


def pack_sequences(
    pieces: DataFrame, capacity: int, settings: EvolutionSettings = EvolutionSettings()
) -> DataFrame:
    """Assemble ``split_into_pieces`` output into one row per sequence, as assigned by ``pack_pieces``.

    Each row has ``sequence_id``, ``n_tokens``, ``ids``, the ``doc_ids`` of its pieces, and ``spans``
    with each piece's position and its checksum before assembly. Sequences are assembled in their
    pool's partition, so token ids are shuffled once. Only the few sequences that combine leftovers
    from several pools are shuffled again.
    """
    span_cols = ("offset", "length", "row.doc_id", "row.piece", "row.start")
    part = struct(*span_cols, crc32("row.ids").alias("ids_crc32"), "row.ids")
    aggs = F.sum("length").alias("n_tokens"), sort_array(collect_list(part)).alias(
        "parts"
    )
    assigned = _assign_sequences(pieces, capacity, settings)
    single_pool = (
        assigned.filter(~col("mixed"))
        .groupBy("pool", "sequence_id")
        .agg(*aggs)
        .drop("pool")
    )
    cross_pool = assigned.filter("mixed").groupBy("sequence_id").agg(*aggs)
    return single_pool.unionByName(cross_pool).select(
        "sequence_id",
        "n_tokens",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        transform("parts", lambda span: span.dropFields("ids")).alias("spans"),
    )


def _assign_sequences(
    pieces: DataFrame, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Return each ``row`` with its ``sequence_id`` and ``offset``, partitioned by ``pool``.

    All rows of a sequence belong to the same pool unless the sequence is flagged as ``mixed``.
    """
    pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            "length",
            xxhash64("doc_id", "piece").alias("draw"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    is_valid_length = col("length").between(1, capacity)
    total_count, valid_count = pieces.agg(count("*"), count_if(is_valid_length)).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have a length of 1 to {capacity}"
        )

    # Salt skewed ids so that their rows do not all hash to the same pool.
    salted = with_salt(
        pieces, find_skewed_keys(pieces, ["draw"], partners=_SEARCH_WEIGHT), "copy"
    )
    num_pools = total_count // settings.pool_pieces + 1
    pooled = salted.withColumn(
        "pool", pmod(xxhash64("draw", "salt"), num_pools).cast("int")
    )
    lengths = sort_array(collect_list(col("length").cast("int")), asc=False)
    pool_lengths = pooled.groupBy("pool").agg(lengths.alias("lengths"))
    best_packings = _find_best_packings(pool_lengths, num_pools, capacity, settings)
    layouts = _build_pool_layouts(best_packings, num_pools, capacity, settings)

    longest_first = Window.partitionBy("pool").orderBy(
        desc("length"), "row.doc_id", "row.piece"
    )
    ranked = pooled.withColumn("rank", row_number().over(longest_first) - 1)
    # Using only the pool as the join key avoids reshuffling the pieces.
    return ranked.join(layouts, "pool").select(
        "row",
        "length",
        "pool",
        get("sequence_ids", "rank").alias("sequence_id"),
        get("offsets", "rank").cast("bigint").alias("offset"),
        get("mixed", "rank").alias("mixed"),
    )


def _build_pool_layouts(
    best_packings: DataFrame, num_pools: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Repack leftovers across pools and return each pool's piece assignments, longest piece first."""

    def repack_pools(packings: pa.Table) -> pa.Table:
        packings = packings.sort_by("pool")
        lengths, bounds = flatten_lists(packings["lengths"].combine_chunks())
        bins, _ = flatten_lists(packings["bins"].combine_chunks())
        pool_ids = np.repeat(packings["pool"].to_numpy(), np.diff(bounds))
        sequence_ids = repack_emptiest_bins(
            Island(
                lengths.astype(np.int64), capacity, np.random.default_rng(settings.seed)
            ),
            bins.astype(np.int64) * num_pools + pool_ids,
            _LEFTOVERS_PER_POOL * len(packings),
            settings.population,
            settings.offspring,
        )
        assignments = {
            "sequence_ids": sequence_ids,
            "offsets": _compute_piece_offsets(sequence_ids, lengths),
            "mixed": np.isin(
                sequence_ids, sequence_ids[sequence_ids % num_pools != pool_ids]
            ),
        }
        list_columns = {
            name: build_list_array(values, bounds)
            for name, values in assignments.items()
        }
        return pa.table({"pool": packings["pool"], **list_columns})

    pool_group = expr(f"pool DIV {_NEIGHBOURS}")
    return best_packings.groupBy(pool_group).applyInArrow(repack_pools, _LAYOUT_SCHEMA)


def _compute_piece_offsets(sequence_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each piece's start offset within its sequence, placing the longest pieces first."""
    order = np.lexsort((-lengths, sequence_ids))
    sorted_ids = sequence_ids[order]
    starts = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty(len(order), np.int32)
    offsets[order] = starts - starts[np.searchsorted(sorted_ids, sorted_ids)]
    return offsets


def _find_best_packings(
    pool_lengths: DataFrame, num_pools: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Return each ``pool`` with its descending ``lengths`` and the ``bins`` of its fittest packing."""
    population = pool_lengths.select(
        "pool",
        explode(sequence(lit(0), lit(settings.islands - 1))).alias("island"),
        "lengths",
        lit(None).cast("array<int>").alias("bins"),
    )
    # The rows are few but expensive to process, so Spark must not coalesce their partitions.
    num_partitions = min(
        num_pools * settings.islands,
        get_fixed_partition_count(pool_lengths.sparkSession),
    )
    for epoch in range(settings.epochs):
        islands = population.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        population = islands.applyInArrow(
            make_island_epoch_fn(epoch, capacity, settings), _POPULATION_SCHEMA
        )
    fittest = F.min(struct("cost", "bins", "lengths")).alias("fittest")
    return (
        population.groupBy("pool")
        .agg(fittest)
        .select("pool", "fittest.lengths", "fittest.bins")
    )


def make_island_epoch_fn(
    epoch: int, capacity: int, settings: EvolutionSettings
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that evolves one island and copies its best packing to the next island."""

    def evolve(rows: pa.Table) -> pa.Table:
        pool_id = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([settings.seed, pool_id, island_id, epoch])
        island = Island(lengths.astype(np.int64), capacity, rng)
        input_packings = (bins.values.to_numpy() for bins in rows["bins"].drop_null())
        population = sorted(input_packings, key=np.ndarray.tobytes) or [
            island.founder(jitter)
            for jitter in np.linspace(0, 0.2, settings.population)
        ]
        survivors = island.evolve(population, settings.population, settings.offspring)
        packings = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % settings.islands
        ]
        return pa.table(
            {
                "pool": pa.array([pool_id] * len(packings), pa.int32()),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths] * len(packings),
                "bins": packings,
                "cost": [island.cost(packing) for packing in packings],
            }
        )

    return evolve
