"""Hamming-distance similarity join on 64-bit fingerprints, using the general pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds
sum to ``distance - m + 1``. Two fingerprints within the distance are then within the threshold in
at least one partition (Qin et al., "GPH: similarity search in Hamming space", 2018). This holds for
any partitioning and any such thresholds, so the estimates here affect cost but never correctness.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mixprep.llm.batches import expand_ranges, cache_per_worker, split_by_size
from mixprep.llm.components import compute_spanning_edges
from mixprep.llm.tiles import map_tiles

FINGERPRINT_BITS = 64
MAX_DISTANCE = 10

# Histograms cover blocks of at most this many bits, which bounds their size.
_BLOCK_BITS = 11
# Each probe is a shuffled row and costs about as much as verifying this many candidates.
_PROBE_COST = 30
_PAIR_BATCH_SIZE = 1 << 20
# Hot keys are detected from a sample of about this many fingerprints per full tile.
_COUNTED_PER_TILE = 64


@dataclass(frozen=True)
class ProbePlanner:
    """Chooses probe thresholds per fingerprint, using statistics of a fixed size.

    Attributes:
        distance: Maximum Hamming distance between matching fingerprints.
        partitions: Bit positions of each partition.
        total: Number of fingerprints.
        shells: Fraction of fingerprints at each distance from each value, per partition and block.
    """

    distance: int
    partitions: list[np.ndarray]
    total: int
    shells: list[list[np.ndarray]]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate count plus probe cost by partition, threshold + 1 and fingerprint."""
        steps = self.distance + 1
        costs = np.zeros((len(self.partitions), steps + 1, len(fingerprints)))
        for part, bits in enumerate(self.partitions):
            # Blocks are assumed to be independent, so their distance distributions are convolved.
            pmf = np.zeros((steps, len(fingerprints)))
            pmf[0] = 1
            for block, shells in zip(_split_bit_blocks(bits), self.shells[part]):
                block_pmf = shells[:, _gather_bits(fingerprints, block)]
                pmf = np.array(
                    [
                        (pmf[: d + 1] * block_pmf[d::-1]).sum(axis=0)
                        for d in range(steps)
                    ]
                )
            probes = np.array([comb(len(bits), d) for d in range(steps)], float)
            costs[part, 1:] = np.cumsum(
                self.total * pmf + _PROBE_COST * probes[:, None], axis=0
            )
        return costs

    def postings(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Index each fingerprint under its own keys and probe all keys within its thresholds."""
        thresholds = allocate_thresholds(self.costs(fingerprints))
        for part, bits in enumerate(self.partitions):
            mask = _build_bit_masks([bits])[0]
            for threshold in np.unique(thresholds[part]).tolist():
                radii = range(max(threshold, 0) + 1)
                flips = _build_bit_masks(
                    [bit_set for d in radii for bit_set in combinations(bits, d)]
                )
                group = fingerprints[thresholds[part] == threshold]
                for chunk in np.array_split(
                    group, 1 + len(group) * len(flips) // _PAIR_BATCH_SIZE
                ):
                    num_rows = len(chunk) * len(flips)
                    yield pa.record_batch(
                        {
                            "key": ((chunk & mask)[:, None] ^ flips).ravel(),
                            "part": np.full(num_rows, part, np.int8),
                            "node": np.repeat(chunk, len(flips)),
                            "stored": np.tile(flips == 0, len(chunk)),
                            "probing": np.full(num_rows, threshold >= 0),
                        }
                    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return minimum-cost thresholds by partition and fingerprint, given ``ProbePlanner.costs``.

    A threshold t uses t + 1 units from a budget of ``distance + 1``. Dynamic programming tracks the
    minimum cost of allocating each number of units to the partitions processed so far.
    """
    num_parts, num_options, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for part in range(1, num_parts):
        totals = [
            costs[part, : units + 1] + min_costs[units::-1]
            for units in range(num_options)
        ]
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    allocation = np.zeros((num_parts, num_fingerprints), np.int64)
    allocation[0] = num_options - 1
    for part in range(num_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(num_fingerprints)]
        allocation[0] -= allocation[part]
    return allocation - 1


def group_correlated_bits(cooccurrence: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Greedily group the most correlated bits into evenly sized partitions.

    ``cooccurrence`` holds, for each pair of bits, the fraction of fingerprints with both set.
    Correlated bits skew a partition's value distribution, which variable thresholds can exploit.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(abs_corr, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(num_parts, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        partitions.append(np.array(group))
    return partitions


def fit_probe_planner(
    nodes: DataFrame, distance: int, num_parts: int | None = None
) -> ProbePlanner:
    """Fit bit partitions and candidate statistics on all distinct fingerprints in ``node``.

    The default is three partitions, or two once the input is large enough that three would produce
    too many random key collisions. More are used for distances that would need a wide probe radius.
    """
    total = max(nodes.count(), 1)
    num_parts = num_parts or max(3 if total < 1 << 27 else 2, distance // 2 + 1)

    def count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
        bits = (fingerprints[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
        return bits.T @ bits

    partitions = group_correlated_bits(
        _aggregate_counts(nodes, count_bit_pairs, (FINGERPRINT_BITS, FINGERPRINT_BITS))
        / total,
        num_parts,
    )
    blocks = [block for bits in partitions for block in _split_bit_blocks(bits)]

    def count_block_values(fingerprints: np.ndarray) -> np.ndarray:
        values = (_gather_bits(fingerprints, block) for block in blocks)
        return np.array(
            [np.bincount(value, minlength=1 << _BLOCK_BITS) for value in values]
        )

    frequencies = iter(
        _aggregate_counts(nodes, count_block_values, (len(blocks), 1 << _BLOCK_BITS))
        / total
    )
    shells = [
        [
            _sum_shares_by_distance(next(frequencies), distance)
            for _ in _split_bit_blocks(bits)
        ]
        for bits in partitions
    ]
    return ProbePlanner(distance, partitions, total, shells)


def find_hamming_edges(
    nodes: DataFrame,
    distance: int,
    num_parts: int | None = None,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Return ``node``, ``other`` edges with the same components as all pairs within ``distance``.

    ``nodes`` is a materialized table of distinct fingerprints. Every candidate is verified, but
    each task emits only a spanning forest, so a dense cluster yields no more edges than a chain.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be 0 to {MAX_DISTANCE} bits")
    planner = fit_probe_planner(nodes, distance, num_parts)
    get_planner = cache_per_worker(nodes.sparkSession, lambda: planner)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from get_planner().postings(batch["node"].to_numpy())

    def verify_candidates(
        tiles: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = tiles["node"].to_numpy()
        stored, probing = (
            np.flatnonzero(tiles[role]) for role in ("stored", "probing")
        )
        stored_offsets = np.searchsorted(stored, offsets)
        tile_idx = np.searchsorted(offsets, probing, "right") - 1
        starts = stored_offsets[tile_idx]
        num_candidates = np.diff(stored_offsets)[tile_idx]
        for start, stop in split_by_size(num_candidates, _PAIR_BATCH_SIZE):
            chunk = slice(start, stop)
            left = np.repeat(fingerprints[probing[chunk]], num_candidates[chunk])
            right = fingerprints[
                stored[expand_ranges(starts[chunk], num_candidates[chunk])]
            ]
            # Both endpoints find each edge, so keep only the match from the larger one.
            is_match = (left > right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            )
            yield pa.record_batch(
                [*compute_spanning_edges(left[is_match], right[is_match])],
                ["node", "other"],
            )

    def build_postings(df: DataFrame) -> DataFrame:
        schema = (
            "key bigint, part tinyint, node bigint, stored boolean, probing boolean"
        )
        return df.select("node").mapInArrow(emit_postings, schema)

    sample_interval = max(tile_rows // _COUNTED_PER_TILE, 1)
    sample_df = build_postings(
        nodes.filter(F.hash("node") % sample_interval == 0)
    ).withColumn("weight", lit(sample_interval))
    edge_schema = "node bigint, other bigint"
    return map_tiles(
        build_postings(nodes),
        ["key", "part"],
        "node",
        tile_rows,
        verify_candidates,
        edge_schema,
        sample_df,
    )


def _aggregate_counts(
    nodes: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a fixed-size count matrix over all fingerprints."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["node"].to_numpy()) for batch in batches), np.zeros(shape)
        ).ravel()
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    partial_counts = nodes.select("node").mapInArrow(
        count_partition, "cell bigint, n double"
    )
    sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _sum_shares_by_distance(frequencies: np.ndarray, distance: int) -> np.ndarray:
    """For each d up to ``distance`` and each value, sum the frequencies at Hamming distance d."""
    shells = np.zeros((distance + 1, len(frequencies)))
    shells[0] = frequencies
    for bit in range(_BLOCK_BITS):
        shells[1:] += shells[:-1, np.arange(len(frequencies)) ^ 1 << bit]
    return shells


def _split_bit_blocks(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _BLOCK_BITS))


def _gather_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


def _build_bit_masks(bit_sets: Sequence[Sequence[int]]) -> np.ndarray:
    masks = [sum(1 << int(bit) for bit in bits) for bits in bit_sets]
    return np.array(masks, np.uint64).view(np.int64)
