"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds the rank of the pair that starts at symbol ``i``, with ``i`` in its low bits,
and every internal node holds the minimum of its children. The root therefore identifies the
leftmost pair with the lowest rank. A merge updates three leaves and their paths to the root.
"""

from collections.abc import Sequence

import numpy as np

from mixprep.llm.batches import expand_ranges

# Sentinel for a symbol removed by a merge, and for padding outside a word.
REMOVED = -1

_NO_PAIR = 1 << 30
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Words up to this length are common, so their trees are updated in vectorized NumPy batches.
_LOCKSTEP_WIDTH = 128


class MergeTable:
    """A vocabulary's ``(left, right, merged)`` merge rules, in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        pairs = sorted(self._rank)
        self._keys = np.array([left << 32 | right for left, right in pairs] + [1 << 62])
        self._key_ranks = np.array([self._rank[pair] for pair in pairs] + [_NO_PAIR])

    def merge_words(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each segment of ``symbols``, marking removed symbols ``REMOVED``."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        width = 2
        while width <= _LOCKSTEP_WIDTH:
            words = np.flatnonzero((lengths > width // 2) & (lengths <= width))
            positions = expand_ranges(offsets[words], lengths[words])
            mask = np.arange(width + 1) < lengths[words, None]
            rows = np.full(mask.shape, REMOVED)
            rows[mask] = symbols[positions]
            self._merge_rows(rows, width)
            symbols[positions] = rows[mask]
            width *= 2
        for word in np.flatnonzero(lengths > _LOCKSTEP_WIDTH):
            span = slice(offsets[word], offsets[word + 1])
            symbols[span] = self.merge_word(symbols[span].tolist())
        return symbols

    def merge_word(self, symbols: list[int]) -> list[int]:
        """Merge one word of any length in O(n log n), marking removed symbols ``REMOVED``."""
        count = len(symbols)
        width = 1 << len(symbols).bit_length()
        symbols = [*symbols, REMOVED]
        next_pos = [*range(1, count + 1), count]
        prev_pos = list(range(-1, count))
        tree = [_NO_PAIR << _POSITION_BITS] * (2 * width)

        def update_leaf(pos: int) -> None:
            rank = self._rank.get((symbols[pos], symbols[next_pos[pos]]), _NO_PAIR)
            node = width + pos
            min_value = rank << _POSITION_BITS | pos
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node = node >> 1

        for pos in range(count - 1):
            update_leaf(pos)
        while (rank := tree[1] >> _POSITION_BITS) != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), REMOVED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_leaf(pos)
        return symbols[:count]

    def _merge_rows(self, symbols: np.ndarray, width: int) -> None:
        """Merge rows of ``width`` symbols plus an end sentinel in place, using one tree per row."""
        count = len(symbols)
        positions = np.arange(width + 1)
        next_pos, prev_pos = (np.tile(positions + step, (count, 1)) for step in (1, -1))
        tree = np.zeros((count, 2 * width), np.int64)
        tree[:, width:] = self._leaves(symbols[:, :-1], symbols[:, 1:], positions[:-1])
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        rows = np.arange(count)
        flat_tree = tree.reshape(-1)
        while len(rows := rows[tree[rows, 1] >> _POSITION_BITS != _NO_PAIR]):
            roots = tree[rows, 1]
            left = roots & _POSITION_MASK
            right = next_pos[rows, left]
            symbols[rows, left], symbols[rows, right] = (
                self._merged[roots >> _POSITION_BITS],
                REMOVED,
            )
            next_pos[rows, left] = next_pos[rows, right]
            prev_pos[rows, next_pos[rows, right]] = left
            row_offsets = rows * 2 * width
            for pos in (right, left, np.maximum(prev_pos[rows, left], 0)):
                node = width + pos
                min_value = self._leaves(
                    symbols[rows, pos], symbols[rows, next_pos[rows, pos]], pos
                )
                for _ in range(width.bit_length()):
                    flat_tree[row_offsets + node] = min_value
                    min_value = np.minimum(
                        min_value, flat_tree[row_offsets + (node ^ 1)]
                    )
                    node = node >> 1

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        ranks = np.where(
            self._keys[indices] == keys, self._key_ranks[indices], _NO_PAIR
        )
        return ranks << _POSITION_BITS | positions
