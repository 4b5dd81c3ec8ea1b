"""Text statistics for the quality classifier: ratios for voting and hashed features for scoring."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mixprep.llm.batches import (
    HASH_MULTIPLIER,
    to_code_points,
    expand_ranges,
    lengths_to_offsets,
    segment_sums,
    unicode_categories,
)

# Bit flags for character classes.
SMALL = 1
CAPITAL = 2
DIGIT = 4
PUNCTUATION = 8
SYMBOL = 16
NOT_LETTER = DIGIT | PUNCTUATION | SYMBOL

# Unicode classifies these as punctuation, but they act as symbols in prose.
_SYMBOL_LIKE = "#%&*@\\_"


def character_kinds() -> np.ndarray:
    """Return the character class of every code point. Caseless letters count as lowercase."""
    categories = unicode_categories()
    major = categories.astype("U1")
    conditions = [
        categories == "Lu",
        (major == "L") | (major == "M"),
        major == "N",
        major == "P",
    ]
    char_classes = np.select(
        conditions, [CAPITAL, SMALL, DIGIT, PUNCTUATION], SYMBOL
    ).astype(np.uint8)
    char_classes[[ord(character) for character in _SYMBOL_LIKE]] = SYMBOL
    return char_classes


class TextProfile:
    """Word statistics for a batch of texts split on whitespace. Ratios have one value per text."""

    def __init__(self, texts: pa.Array, char_classes: np.ndarray) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(word_lists.flatten(), "")
        dict_encoded = word_lists.flatten().filter(is_non_empty).dictionary_encode()
        self._text = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        self._word = dict_encoded.indices.to_numpy()
        self.words = np.bincount(self._text, minlength=len(texts))

        # Classify characters only once per distinct word.
        self._points, self._spans = to_code_points(dict_encoded.dictionary)
        self._kinds = char_classes[self._points]
        self._word_kinds = np.bitwise_or.reduceat(self._kinds, self._spans[:-1])

    def character_share(self, class_mask: int) -> np.ndarray:
        """Return the fraction of non-whitespace characters whose class is in ``class_mask``."""
        match_counts = segment_sums(self._kinds & class_mask > 0, self._spans)
        return self._mean(match_counts) / np.maximum(
            self._mean(np.diff(self._spans)), 1
        )

    def noisy_word_share(self) -> np.ndarray:
        """Return the fraction of words containing a symbol or a doubled punctuation mark."""
        is_doubled = (self._kinds == PUNCTUATION) & (
            self._points == np.roll(self._points, 1)
        )
        is_doubled[self._spans[:-1]] = False
        return self._mean(
            segment_sums(is_doubled | (self._kinds == SYMBOL), self._spans) > 0
        )

    def letterless_word_share(self) -> np.ndarray:
        return self._mean(self._word_kinds & (SMALL | CAPITAL) == 0)

    def top_word_share(self) -> np.ndarray:
        text_idx, _, counts = self._word_counts
        max_counts = np.zeros(len(self.words), np.int64)
        np.maximum.at(max_counts, text_idx, counts)
        return max_counts / np.maximum(self.words, 1)

    def stutter_share(self) -> np.ndarray:
        """Return the fraction of words that repeat the previous word."""
        is_repeat = (np.diff(self._word) == 0) & (np.diff(self._text) == 0)
        return self._per_word(self._text[1:][is_repeat])

    def repeated_pair_share(self) -> np.ndarray:
        """Return the fraction of word bigrams that already occurred earlier in the text."""
        text_idx, counts = self._pair_counts
        return self._per_word(text_idx, counts - 1)

    def monotony(self) -> np.ndarray:
        """Return sqrt(word count) / distinct word count, which is largely independent of length."""
        distinct_counts = np.bincount(self._word_counts[0], minlength=len(self.words))
        return np.sqrt(self.words) / np.maximum(distinct_counts, 1)

    def hashed_features(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (text index, hash bucket, fraction of the text's words) arrays.

        Each word contributes four features, hashed into ``2**bits`` buckets: its identity, its
        shape, its binned term frequency and the count of its bigram with the previous word.
        """
        text_idx, word_idx, counts = self._word_counts
        bigram_text_idx, bigram_counts = self._pair_counts
        term_freqs = counts / self.words[text_idx]

        lengths = np.diff(self._spans)
        last_idx = self._spans[1:] - 1
        positional_hashes = _mix_hash(expand_ranges(0, lengths) << 21 | self._points)
        word_hashes = segment_sums(positional_hashes, self._spans, np.uint64).view(
            np.int64
        )
        trailing_marks = np.where(
            self._kinds[last_idx] >= PUNCTUATION, self._points[last_idx], 0
        ).astype(np.int64)
        feature_groups = [
            word_hashes[word_idx],
            (trailing_marks << 8 | self._word_kinds)[word_idx],
            np.where(counts > 2, np.floor(np.log2(term_freqs)), counts).astype(
                np.int64
            ),
            np.minimum(bigram_counts, 8),
        ]
        hashes = np.concatenate(
            [_mix_hash(keys << 2 | i) for i, keys in enumerate(feature_groups)]
        )
        return (
            np.concatenate([text_idx, text_idx, text_idx, bigram_text_idx]),
            (hashes >> np.uint64(64 - bits)).astype(np.int64),
            np.concatenate(
                [
                    term_freqs,
                    term_freqs,
                    term_freqs,
                    bigram_counts / self.words[bigram_text_idx],
                ]
            ),
        )

    @cached_property
    def _word_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts = np.unique(self._text << 32 | self._word, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts

    @cached_property
    def _pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Text index and count of each bigram. A text's first word is paired with a sentinel."""
        is_first = np.diff(self._text, prepend=-1) > 0
        prev_word_idx = np.where(is_first, -1, np.roll(self._word, 1)).astype(np.int64)
        bigram_hashes = _mix_hash(prev_word_idx << 32 | self._word) >> np.uint64(24)
        keys, counts = np.unique(
            self._text << 40 | bigram_hashes.view(np.int64), return_counts=True
        )
        return keys >> 40, counts

    def _mean(self, distinct_word_values: np.ndarray) -> np.ndarray:
        totals = segment_sums(
            distinct_word_values[self._word], lengths_to_offsets(self.words)
        )
        return totals / np.maximum(self.words, 1)

    def _per_word(
        self, text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(self.words)) / np.maximum(
            self.words, 1
        )


def _mix_hash(keys: np.ndarray) -> np.ndarray:
    hashes = (keys.view(np.uint64) + np.uint64(1)) * HASH_MULTIPLIER
    return (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER
