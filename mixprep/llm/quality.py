"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
each one's accuracy from their agreement (Dawid and Skene, 1979), which converts the votes into a
probability that the document is good. These soft labels train a linear model over hashed features,
and only that model is used for inference.
"""

import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from mixprep.llm.batches import (
    map_text_batches,
    cache_per_worker,
    slice_text_batches,
    sanitize_texts,
)
from mixprep.llm.text_profile import (
    CAPITAL,
    NOT_LETTER,
    SYMBOL,
    TextProfile,
    character_kinds,
)
from mixprep.session import get_fixed_partition_count, materialize

ABSTAIN, BAD, GOOD = 0, 1, 2

# At most 3 ** MAX_LABELLERS vote patterns are collected to the driver.
MAX_LABELLERS = 12

# L2 regularisation strength, applied to half the sum of the squared weights.
RIDGE_PENALTY = 1e-5

_TEXTS_PER_FIT = 1_024
# L-BFGS settings: the gradient norm at convergence, and the steps kept to estimate curvature.
_GRADIENT_TOLERANCE = 1e-7
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class Labeller:
    """A labelling function that thresholds ``measure``.

    It votes good below ``good_below`` and bad above ``bad_above``. It abstains in between, and on
    texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 12

    def votes(self, profile: TextProfile) -> np.ndarray:
        value = self.measure(profile)
        conditions = [
            profile.words < self.min_words,
            value > self.bad_above,
            value < self.good_below,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


LABELLERS = (
    Labeller(
        "symbols",
        lambda profile: profile.character_share(SYMBOL),
        0.03,
        0.08,
        min_words=1,
    ),
    Labeller(
        "non-letters", lambda profile: profile.character_share(NOT_LETTER), 0.1, 0.25
    ),
    Labeller("capitals", lambda profile: profile.character_share(CAPITAL), 0.15, 0.4),
    Labeller("noisy words", TextProfile.noisy_word_share, 0.1, 0.3, min_words=4),
    Labeller("letterless words", TextProfile.letterless_word_share, 0.15, 0.3),
    Labeller("top word", TextProfile.top_word_share, 0.15, 0.25, min_words=25),
    Labeller("stutter", TextProfile.stutter_share, 0.1, 0.3),
    Labeller("repeated pairs", TextProfile.repeated_pair_share, 0.35, 0.6),
    Labeller("monotony", TextProfile.monotony, 0.3, 0.4, min_words=25),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated class prior and labeller accuracies.

    Attributes:
        good_share: Fraction of documents that are good.
        accuracy_on_good: Each labeller's accuracy when it votes on a good document.
        accuracy_on_bad: Each labeller's accuracy when it votes on a bad document.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good, for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = math.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear quality model and the label model that it was trained from.

    ``weights`` holds one weight per hash bucket, followed by the bias.
    """

    weights: np.ndarray
    label_model: LabelModel

    def classify(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` (0 to 1) and ``kept``, true if the score is at least ``threshold``.

        Null, empty and blank texts score 0. Texts are never truncated, and no shuffle is needed.
        All rows are preserved, including duplicates, as are all columns except existing ones with
        the output names. Empty input produces empty output.
        """
        weights = self.weights
        get_resources = cache_per_worker(
            documents.sparkSession, lambda: (character_kinds(), weights)
        )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            char_kinds, model_weights = get_resources()
            profile = TextProfile(texts, char_kinds)
            text_ids, bucket_ids, values = profile.hashed_features(
                len(model_weights).bit_length() - 1
            )
            margins = (
                np.bincount(text_ids, values * model_weights[bucket_ids], len(texts))
                + model_weights[-1]
            )
            scores = np.where(profile.words > 0, _sigmoid(margins), 0.0)
            return [scores, scores >= threshold]

        return map_text_batches(
            documents, "quality_score double, kept boolean", score_batch
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation over distinct rows of ``votes``, weighted by ``counts``.

    Each accuracy is smoothed with pseudo-counts of two correct votes and one incorrect vote, so it
    is defined even if the corpus has no bad documents. No iteration decreases the likelihood, so
    the estimates converge.
    """
    # Rows where every labeller abstains carry no information and would only slow convergence.
    has_votes = (votes != ABSTAIN).any(axis=1)
    votes = votes[has_votes]
    counts = counts[has_votes]
    vote_mask = votes != ABSTAIN
    p_good = 0.5 ** (votes == BAD).sum(axis=1)
    while True:
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        model = LabelModel(
            good_share=(good_counts.sum() + 2) / (counts.sum() + 3),
            accuracy_on_good=(good_counts @ (votes == GOOD) + 2)
            / (good_counts @ vote_mask + 3),
            accuracy_on_bad=(bad_counts @ (votes == BAD) + 2)
            / (bad_counts @ vote_mask + 3),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if counts @ np.abs(p_good - prev_p_good) <= 1e-8 * counts.sum():
            return model


def fit_quality_classifier(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_texts: int = 8_192,
    hash_bits: int = 18,
) -> QualityClassifier:
    """Train a quality classifier using only the ``text`` column.

    Each distinct non-blank text counts once, so null, blank and duplicate rows do not affect the
    result. If the training data has no words, the classifier keeps every non-blank text.

    Args:
        documents: Training corpus. The label model is estimated from the votes on all documents.
        labellers: Heuristic labelling functions.
        max_training_texts: Maximum number of texts used to fit the linear model; those with the
            smallest hashes are selected. Each task fits about a thousand, and the resulting
            weights are averaged.
        hash_bits: The linear model has ``2**hash_bits`` feature weights.
    """
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Need 1 to {MAX_LABELLERS} labellers")
    if max_training_texts < 1:
        raise ValueError("The scorer needs at least one text to learn from")
    spark = documents.sparkSession
    texts = documents.select("text", xxhash64("text").alias("draw"))
    texts = texts.filter(col("text").rlike(r"\S"))
    get_char_kinds = cache_per_worker(spark, character_kinds)
    place_values = 3 ** np.arange(len(labellers))

    def apply_labellers(profile: TextProfile) -> np.ndarray:
        return np.column_stack([labeller.votes(profile) for labeller in labellers])

    def encode_votes(batch: pa.Array) -> list[np.ndarray]:
        return [apply_labellers(TextProfile(batch, get_char_kinds())) @ place_values]

    votes_df = materialize(
        map_text_batches(
            texts, "pattern bigint", encode_votes, keep_text=False
        ).distinct()
    )
    pattern_counts = votes_df.groupBy("pattern").count().toArrow().sort_by("pattern")
    patterns, counts = (column.to_numpy() for column in pattern_counts.columns)
    label_model = fit_label_model(patterns[:, None] // place_values % 3, counts)

    def fit_partition(partition: pa.Table) -> pa.Table:
        entries, targets = [], []
        for batch in slice_text_batches(partition.sort_by("draw").to_batches(), "text"):
            profile = TextProfile(sanitize_texts(batch["text"]), get_char_kinds())
            text_ids, bucket_ids, values = profile.hashed_features(hash_bits)
            packed_keys, key_ids = np.unique(
                (text_ids + len(targets)) << 32 | bucket_ids, return_inverse=True
            )
            entries.append(
                (
                    packed_keys >> 32,
                    packed_keys & 0xFFFFFFFF,
                    np.bincount(key_ids, values),
                )
            )
            targets.extend(label_model.posterior(apply_labellers(profile)))
        all_text_ids = np.arange(len(targets))
        entries.append(
            (
                all_text_ids,
                np.full_like(all_text_ids, 1 << hash_bits),
                np.ones(len(targets)),
            )
        )
        text_ids, bucket_ids, values = map(np.concatenate, zip(*entries))
        buckets, feature_ids = np.unique(bucket_ids, return_inverse=True)
        weights = fit_logistic_regression(
            text_ids, feature_ids, values, np.array(targets)
        )
        return pa.table({"bucket": buckets, "weight": weights})

    smallest_hashes = votes_df.orderBy("draw").limit(max_training_texts)
    sample_size, max_hash = smallest_hashes.agg(count("*"), F.max("draw")).first()
    num_partitions = max(sample_size // _TEXTS_PER_FIT, 1)
    sample = texts.filter(col("draw") <= max_hash).distinct()
    sample = sample.withColumn("part", pmod(F.hash("draw"), num_partitions))
    partitioned_df = sample.repartitionById(
        min(num_partitions, get_fixed_partition_count(spark)), "part"
    )
    weights_df = partitioned_df.groupBy("part").applyInArrow(
        fit_partition, "bucket bigint, weight double"
    )
    bucket_totals = (
        weights_df.groupBy("bucket").agg(F.sum("weight"), count("*")).toArrow()
    )
    buckets, weight_sums, fit_counts = (
        column.to_numpy() for column in bucket_totals.columns
    )
    weights = np.zeros((1 << hash_bits) + 1)
    # Every fitted partition emits a bias term, so the maximum count is the number of models.
    weights[buckets] = weight_sums / fit_counts.max(initial=1)
    return QualityClassifier(weights, label_model)


def fit_logistic_regression(
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft targets, running L-BFGS to convergence."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = np.bincount(row_ids, values * weights[feature_ids])
        loss = np.mean(np.logaddexp(0, margins) - targets * margins)
        data_gradient = np.bincount(
            feature_ids, values * (_sigmoid(margins) - targets)[row_ids]
        ) / len(targets)
        return (
            loss + RIDGE_PENALTY / 2 * weights @ weights,
            data_gradient + RIDGE_PENALTY * weights,
        )

    weights, history = np.zeros(feature_ids.max() + 1), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    loss, gradient = loss_and_gradient(weights)
    while np.linalg.norm(gradient) > _GRADIENT_TOLERANCE:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if trial[0] == loss:
            # Any remaining improvement is below floating-point precision.
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal, 1980) over past steps and gradient deltas."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
