"""Interpolated Kneser-Ney character models, estimated in Spark and stored in sorted hash arrays.

For a character c after the context h, ``P(c | h) = weight(hc) + backoff(h) * P(c | shorter h)``.
The weight is the discounted count of hc divided by the total count of h, and the backoff is the
remaining probability mass for h. Lower orders use continuation counts: the number of distinct
characters that precede an n-gram (Chen and Goodman, "An empirical study of smoothing techniques",
1998).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
    transform,
)

from mixprep.llm.batches import HASH_MULTIPLIER, to_code_points
from mixprep.operators.joins import broadcast_if_small
from mixprep.session import materialize

# The base case of the recursion is a uniform distribution over this many characters.
ALPHABET_SIZE = 0x110000


class HashArray(NamedTuple):
    """A lookup table keyed by sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def look_up(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.values[idx], default)


class CharacterModel(NamedTuple):
    """N-gram ``weights`` and context ``backoffs``, with one table per order starting at 1."""

    weights: list[HashArray]
    backoffs: list[HashArray]


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return hashes


def compute_ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, per model."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for level in range(ngrams.shape[1]):
        suffixes = ngrams[:, -level - 1 :]
        suffix_hashes, suffix_idx = np.unique(
            hash_ngrams(suffixes), return_inverse=True
        )
        context_hashes, context_idx = np.unique(
            hash_ngrams(suffixes[:, :-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.backoffs[level].look_up(context_hashes, 1.0)[
                context_idx
            ]
            model_probs += model.weights[level].look_up(suffix_hashes, 0.0)[suffix_idx]
    return probs


def estimate_models(counts: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Estimate one model per ``lang`` from the count ``n`` of each ``gram`` of length ``order``.

    Every n-gram is stored, so the counts must come from a bounded amount of text. Each input
    character adds at most one n-gram per order.
    """
    group_cols = ["lang", "order"]
    suffixes = transform(
        sequence(lit(1), lit(order - 1)), lambda pos: substr("gram", pos)
    )
    extensions = counts.select("lang", explode(suffixes).alias("gram")).distinct()
    continuations = extensions.select("lang", substr("gram", lit(2)), lit(1))
    grouped = (
        counts.select("lang", "gram", "n").union(continuations).groupBy("lang", "gram")
    )
    adjusted_counts = materialize(
        grouped.agg(F.sum("n").alias("n"), length("gram").alias("order"))
    )

    n1, n2 = (1 + count_if(col("n") == n) for n in (1, 2))
    discounts = adjusted_counts.groupBy(*group_cols).agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # Window partitions are bounded: even a frequent context has at most one row per character.
    context_total = F.sum("n").over(
        Window.partitionBy("lang", left("gram", col("order") - 1))
    )
    entries = adjusted_counts.join(
        broadcast_if_small(materialize(discounts)), group_cols
    )
    weight = ((col("n") - col("discount")) / context_total).alias("weight")
    table = entries.select(*group_cols, "gram", weight).toArrow()
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    return {lang: _build_character_model(table, lang, order) for lang in languages}


def _build_character_model(entries: pa.Table, lang: str, order: int) -> CharacterModel:
    model = CharacterModel([], [])
    for n in range(1, order + 1):
        order_entries = entries.filter(
            (pc.field("lang") == lang) & (pc.field("order") == n)
        )
        ngrams = to_code_points(order_entries["gram"].combine_chunks())[0].reshape(
            -1, n
        )
        hashes = hash_ngrams(ngrams)
        context_hashes = hash_ngrams(ngrams[:, :-1])
        sort_idx = np.argsort(hashes)
        weights = order_entries["weight"].to_numpy()[sort_idx]
        contexts, context_idx = np.unique(context_hashes[sort_idx], return_inverse=True)
        backoffs = np.maximum(
            1 - np.bincount(context_idx, weights), np.finfo(float).eps
        )
        model.weights.append(HashArray(hashes[sort_idx], weights))
        model.backoffs.append(HashArray(contexts, backoffs))
    return model
