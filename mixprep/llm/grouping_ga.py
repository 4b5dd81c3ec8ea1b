"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array of the bin ID assigned to each item, and its genes are whole bins. Items are
always sorted by descending length.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass, replace

import numpy as np

UNPLACED = -1

_BIN_BITS = 24


@dataclass(frozen=True)
class Island:
    """Genetic operators for one set of item ``lengths``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fraction that favours a mix of full and near-empty bins."""
        fill_ratios = self.fills(packing) / self.capacity
        return len(fill_ratios) - float(fill_ratios @ fill_ratios) / (
            len(fill_ratios) + 1
        )

    def best_fit(self, packing: np.ndarray, jitter: float = 0.0) -> np.ndarray:
        """Assign each ``UNPLACED`` item, longest first, to the fullest bin it fits in.

        ``jitter`` is the relative standard deviation of the noise applied to lengths when sorting.
        """
        is_placed = packing != UNPLACED
        fills = np.bincount(packing[is_placed], self.lengths[is_placed]).astype(
            np.int64
        )
        packing = packing.copy()
        packing[is_placed] = (np.cumsum(fills > 0) - 1)[packing[is_placed]]
        free_space = self.capacity - fills[fills > 0]

        items = np.flatnonzero(~is_placed)
        noisy_lengths = self.lengths[items] * self.random.normal(1, jitter, len(items))
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        usable = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        bin_keys = np.sort(free_space[usable] << _BIN_BITS | usable).tolist()
        num_bins = len(free_space)
        bins = []
        for size_key in (self.lengths[items] << _BIN_BITS).tolist():
            idx = bisect_left(bin_keys, size_key)
            if idx == len(bin_keys):
                bin_keys.append(self.capacity << _BIN_BITS | num_bins)
                num_bins += 1
            bin_key = bin_keys.pop(idx)
            insort(bin_keys, bin_key - size_key)
            bins.append(bin_key % (1 << _BIN_BITS))
        packing[items] = bins
        return packing

    def founder(self, jitter: float) -> np.ndarray:
        """Build an initial packing. With zero jitter this is best-fit decreasing."""
        return self.best_fit(np.full(len(self.lengths), UNPLACED, np.int32), jitter)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Copy well-filled bins from ``donor`` into ``receiver`` and repack the displaced items.

        Bins are sampled from those that pack their items more tightly than ``receiver`` does.
        Receiver bins that contain any of those items are removed to avoid duplicates.
        """
        donor_fills = self.fills(donor)
        receiver_fills = self.fills(receiver)
        gains = np.bincount(donor, donor_fills[donor] - receiver_fills[receiver])
        candidates = np.flatnonzero(
            (donor_fills >= np.median(donor_fills)) & (gains > 0)
        )
        priorities = gains[candidates] * self.random.exponential(size=len(candidates))
        is_injected = np.isin(
            donor, candidates[np.argsort(-priorities)[: self.random.integers(1, 5)]]
        )
        child = np.where(np.isin(receiver, receiver[is_injected]), UNPLACED, receiver)
        child[is_injected] = len(receiver_fills) + donor[is_injected]
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted by free space, and repack their items."""
        free_space = self.capacity - self.fills(packing)
        priorities = (free_space + 1) / self.random.exponential(size=len(free_space))
        is_removed = np.isin(
            packing, np.argsort(-priorities)[: self.random.integers(2, 13)]
        )
        return self.best_fit(np.where(is_removed, UNPLACED, packing), jitter=0.2)

    def evolve(
        self, population: list[np.ndarray], size: int, offspring: int
    ) -> list[np.ndarray]:
        """Evolve with replace-worst selection and return the best ``size`` packings, best first."""
        min_bins = -(-self.lengths.sum() // self.capacity)
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(offspring):
            costs = sorted(by_cost)[:size]
            if costs[0] <= min_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in costs}
            rank_a, rank_b, donor_rank = self.random.integers(len(costs), size=3)
            child = self.crossover(
                by_cost[costs[min(rank_a, rank_b)]], by_cost[costs[donor_rank]]
            )
            for packing in (child, self.mutate(child)):
                by_cost[self.cost(packing)] = packing
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]


def repack_emptiest_bins(
    island: Island, packing: np.ndarray, bins: int, population: int, offspring: int
) -> np.ndarray:
    """Repack the items of the ``bins`` emptiest bins into the same number of bins or fewer.

    Items need not be sorted here, and bin IDs need not be contiguous. Full bins are unchanged.
    """
    bin_ids, dense_packing = np.unique(packing, return_inverse=True)
    fills = island.fills(dense_packing)
    emptiest = np.argsort(fills, kind="stable")[:bins]
    items = np.flatnonzero(
        np.isin(dense_packing, emptiest[fills[emptiest] < island.capacity])
    )
    if not len(items):
        return packing
    items = items[np.argsort(-island.lengths[items], kind="stable")]
    freed_bins, initial_packing = np.unique(dense_packing[items], return_inverse=True)
    subproblem = replace(island, lengths=island.lengths[items])
    best_packing = subproblem.evolve(
        [initial_packing, subproblem.founder(0)], population, offspring
    )[0]
    repacked = packing.copy()
    repacked[items] = bin_ids[freed_bins[best_packing]]
    return repacked
