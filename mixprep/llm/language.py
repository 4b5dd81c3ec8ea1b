"""Language identification by minimum cross-entropy under Kneser-Ney character models.

Text is normalized to lowercase letters and marks, with one space after each word. The predicted
language is the one whose model needs the fewest bits per character. Models are fitted on a bounded
sample of complete labelled texts, without n-gram pruning. Confidence and rejection are calibrated
on a 10% holdout of all labelled texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    create_map,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    octet_length,
    percentile_approx,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from mixprep.llm.batches import (
    to_code_points,
    expand_ranges,
    build_list_array,
    map_text_batches,
    lengths_to_offsets,
    cache_per_worker,
    segment_sums,
    slice_text_batches,
    unicode_categories,
    configure_arrow_batch_size,
    sanitize_texts,
)
from mixprep.llm.kneser_ney import (
    CharacterModel,
    estimate_models,
    hash_ngrams,
    compute_ngram_probabilities,
)
from mixprep.llm.ordering import unique_column_name
from mixprep.operators.joins import lookup_join
from mixprep.session import materialize

UNDETERMINED = "und"

_SPACE = ord(" ")
_TEMPERATURES = tuple(2 ** (step / 2) for step in range(13))
# Below this many characters, cross-entropy reflects sampling noise more than writing style.
_NOISY_LENGTH = 100
# Texts are sampled in log-scale hash bands, this many per power of two, to bound the band count.
_BANDS_PER_BIT = 64


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for model size and rejection thresholds.

    Attributes:
        order: Number of characters per n-gram, at least 2.
        max_training_bytes: Byte budget for labelled training text, which also bounds model size.
            It is split equally between languages.
        false_rejections: Fraction of texts in a known language that may exceed the cross-entropy
            ceiling.
        min_ceiling: Lower bound on the ceiling. A long text is accepted up to this far above its
            language's typical cross-entropy, even if the calibration texts vary little.
        min_confidence: Predictions with a lower probability are rejected.
    """

    order: int = 4
    max_training_bytes: int = 8 << 20
    false_rejections: float = 0.001
    min_ceiling: float = 0.5
    min_confidence: float = 0.5


class NgramWindow(NamedTuple):
    """Dictionary-encoded n-grams for one chunk of a batch of texts.

    Attributes:
        grams: Distinct n-grams, as rows of code points.
        which: Index into ``grams`` of the n-gram ending at each character.
        offsets: Start offset of each text, followed by the end offset of the last.
    """

    grams: np.ndarray
    which: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.which)


class NgramExtractor:
    """Extracts character n-grams from Arrow string arrays."""

    def __init__(self) -> None:
        categories = unicode_categories().astype("U1")
        self._is_letter = categories == "L"
        word_chars = np.flatnonzero(self._is_letter | (categories == "M"))
        self._folded = np.full(len(categories), _SPACE, np.uint32)
        self._folded[word_chars] = [
            ord(chr(code_point).lower()[0]) for code_point in word_chars
        ]

    def ngrams(
        self, texts: pa.Array, order: int, chunk_size: int = 1 << 21
    ) -> Iterator[NgramWindow]:
        """Yield all n-grams in chunks of up to ``chunk_size``. Texts with no letters yield none."""
        characters, offsets = self._characters(texts)
        # Each text is left-padded with spaces. Windows that end in the padding are skipped.
        pad_positions = np.concatenate(
            [np.zeros(order, int), np.repeat(offsets[:-1], order - 1)]
        )
        windows = sliding_window_view(
            np.insert(characters, pad_positions, _SPACE), order
        )[order:]
        pad_offsets = (order - 1) * np.arange(len(texts))
        num_chunks = -(-len(characters) // chunk_size)
        for start, stop in pairwise(
            np.linspace(0, len(characters), num_chunks + 1).astype(int)
        ):
            chunk_offsets = np.clip(offsets, start, stop)
            positions = expand_ranges(
                chunk_offsets[:-1] + pad_offsets, np.diff(chunk_offsets)
            )
            hashes = hash_ngrams(windows[positions[0] : positions[-1] + 1])[
                positions - positions[0]
            ]
            ngram_ids, unique_hashes = pd.factorize(hashes)
            unique_positions = np.zeros(len(unique_hashes), np.int64)
            unique_positions[ngram_ids] = positions
            yield NgramWindow(
                windows[unique_positions], ngram_ids, chunk_offsets - start
            )

    def _characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the normalized texts, and their offsets."""
        code_points, offsets = to_code_points(
            pc.binary_join_element_wise(texts, "", " ")
        )
        folded = self._folded[code_points]
        is_space = folded == _SPACE
        keep_mask = ~(is_space & np.roll(is_space, 1))
        contains_letter = np.logical_or.reduceat(
            self._is_letter[code_points], offsets[:-1]
        )
        keep_mask &= np.repeat(contains_letter, np.diff(offsets))
        return folded[keep_mask], lengths_to_offsets(
            segment_sums(keep_mask, offsets, np.int32)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted language models and their calibration parameters.

    Attributes:
        models: Character model for each language.
        settings: Settings used to fit the models.
        temperature: Divisor applied to log-likelihoods so that confidence matches accuracy.
        typical: Median bits per character of each language's own texts.
        ceiling: Maximum accepted ``_excess_cross_entropy`` relative to ``typical``.
    """

    models: dict[str, CharacterModel]
    settings: LanguageSettings
    temperature: float = 1.0
    typical: dict[str, float] = field(default_factory=dict)
    ceiling: float = float("inf")

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``bits_per_char`` and ``rejected``, using only ``text``.

        ``score`` is the calibrated probability of ``lang_pred`` among the known languages. A text
        is rejected if its score is too low or its cross-entropy is too high even under the best
        model, as with gibberish and unknown languages; ``lang_pred`` still holds the best match.
        Ties are broken alphabetically.

        Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are all
        texts if no model was fitted. Texts are never truncated, and no shuffle is required. All
        rows are preserved, including duplicates, and existing columns are kept unless they share
        a name with an output column. Empty input gives empty output.
        """
        scored_df, bits, length = _with_cross_entropies(
            documents, self.models, self.settings.order
        )
        language = _predict_language(bits, list(self.models))
        score = coalesce(_confidence(bits, length, self.temperature), lit(0.0))
        excess = _excess_cross_entropy(bits, length, language, self.typical)
        is_outlier = isnotnull(excess) & (excess > self.ceiling)
        output_cols = {
            "lang_pred": coalesce(language, lit(UNDETERMINED)),
            "score": score,
            "bits_per_char": array_min(bits),
            "rejected": isnull(language)
            | (score < self.settings.min_confidence)
            | is_outlier,
        }
        return scored_df.withColumns(output_cols).drop(bits, length)


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a letter, which is required to identify its language."""
    return col(text_col).rlike(r"\p{L}")


def fit_language_identifier(
    training_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Fit a model for every non-null ``lang`` that has a ``text`` containing a letter.

    Texts are deduplicated within each language. See ``split_training_sample`` for how the training
    texts are selected.
    """
    if settings.order < 2:
        raise ValueError("An n-gram needs at least two characters")
    sample_df, holdout_df = split_training_sample(
        training_df, settings.max_training_bytes
    )
    models = estimate_models(
        materialize(_count_ngrams(sample_df, settings.order)), settings.order
    )
    return _calibrate(LanguageIdentifier(models, settings), holdout_df)


def split_training_sample(
    documents: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``lang`` and ``text`` for a deduplicated training sample and a calibration holdout.

    10% of texts are held out by hash. From the rest, complete texts are sampled in hash order until
    each language reaches its equal share of ``max_bytes``, so rare languages are modelled as well
    as dominant ones. Texts larger than a quarter of that budget are sampled last. Over-budget or
    held-out texts are used only if a language would otherwise have no training data.
    """
    labelled_df = documents.where(isnotnull("lang") & has_letter("text")).select(
        "lang",
        "text",
        xxhash64("text").alias("draw"),
        octet_length("text").alias("size"),
    )
    distinct_df = materialize(labelled_df.drop("text").distinct())
    lang_budget = max_bytes // max(distinct_df.select("lang").distinct().count(), 1)

    # Split on the text hash so that duplicates of a calibration text cannot leak into training.
    is_holdout = col("draw") % 10 == 0
    band = floor(_BANDS_PER_BIT * log2(shiftrightunsigned("draw", 2) + 1))
    is_long = col("size") > lang_budget // 4
    sort_key = struct(
        is_holdout.alias("aside"), is_long.alias("long"), band.alias("band")
    )
    bands_df = distinct_df.groupBy("lang", sort_key.alias("turn")).agg(
        F.sum("size").alias("bytes")
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("lang").orderBy("turn"))
    is_eligible = (col("filled") <= lang_budget) & ~col("turn.aside")
    selected_df = bands_df.withColumn("filled", cumulative_bytes).where(
        is_eligible | (col("filled") == col("bytes"))
    )
    cutoffs_df = materialize(
        selected_df.groupBy("lang").agg(F.max("turn").alias("last_turn"))
    )

    joined_df = lookup_join(labelled_df, cutoffs_df, ["lang"], "draw")
    is_sampled = sort_key <= col("last_turn")
    sample_df = joined_df.where(is_sampled).select("lang", "text").distinct()
    return sample_df, joined_df.where(is_holdout & ~is_sampled).select("lang", "text")


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Return the count ``n`` of each ``gram`` per ``lang``."""
    configure_arrow_batch_size(labelled_df.sparkSession)
    get_extractor = cache_per_worker(labelled_df.sparkSession, NgramExtractor)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.select(["lang"]).to_pandas().groupby("lang")
            for chunk in slice_text_batches(
                map(batch.take, groups.indices.values()), "text"
            ):
                for window in get_extractor().ngrams(
                    sanitize_texts(chunk["text"]), order
                ):
                    ngrams = pa.array(
                        window.grams.ravel().view(f"U{order}"), pa.string()
                    )
                    columns = [
                        pa.repeat(chunk["lang"][0], len(ngrams)),
                        ngrams,
                        window.counts(),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])

    partial_counts = labelled_df.mapInArrow(
        count_partition, "lang string, gram string, n bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame
) -> LanguageIdentifier:
    """Tune the temperature by Brier score, and the ceiling as a quantile of correct predictions."""
    models = identifier.models
    settings = identifier.settings
    holdout_df = holdout_df.withColumn("draw", xxhash64("text"))
    scored_df, bits, length = _with_cross_entropies(holdout_df, models, settings.order)
    scored_df = materialize(scored_df.drop("text").where(size(bits) > 0).distinct())
    is_correct = _predict_language(bits, list(models)) == col("lang")
    median = percentile_approx(array_min(bits), 0.5)
    median_bits = dict(
        scored_df.where(is_correct).groupBy("lang").agg(median).collect()
    )
    if not median_bits:
        return identifier

    excess = when(
        is_correct, _excess_cross_entropy(bits, length, col("lang"), median_bits)
    )
    squared_errors = (
        (_confidence(bits, length, t) - is_correct.cast("int")) ** 2
        for t in _TEMPERATURES
    )
    ceiling, *brier_scores = scored_df.agg(
        percentile_approx(excess, 1 - settings.false_rejections),
        *map(avg, squared_errors),
    ).first()
    return replace(
        identifier,
        temperature=_TEMPERATURES[np.argmin(np.round(brier_scores, 9))],
        typical=median_bits,
        ceiling=max(ceiling, settings.min_ceiling),
    )


def _with_cross_entropies(
    documents: DataFrame, models: dict[str, CharacterModel], order: int
) -> tuple[DataFrame, Column, Column]:
    """Add each text's length and, if it has a letter, its bits per character under each model."""
    model_list = list(models.values())
    get_resources = cache_per_worker(
        documents.sparkSession, lambda: (NgramExtractor(), model_list)
    )

    def compute_entropies(texts: pa.Array) -> list:
        extractor, cached_models = get_resources()
        lengths = np.zeros(len(texts), np.int64)
        total_bits = np.zeros((len(texts), len(cached_models)))
        for ngrams, ngram_ids, offsets in extractor.ngrams(texts, order):
            lengths += np.diff(offsets)
            for model_idx, surprisal in enumerate(
                -np.log2(compute_ngram_probabilities(cached_models, ngrams))
            ):
                total_bits[:, model_idx] += segment_sums(surprisal[ngram_ids], offsets)
        is_nonempty = lengths > 0
        bits_per_char = total_bits[is_nonempty] / lengths[is_nonempty, None]
        return [
            build_list_array(
                bits_per_char.ravel(),
                lengths_to_offsets(is_nonempty * len(cached_models)),
            ),
            lengths,
        ]

    bits_col = unique_column_name(documents, "entropies")
    length_col = unique_column_name(documents, "characters")
    scored_df = map_text_batches(
        documents, f"{bits_col} array<double>, {length_col} bigint", compute_entropies
    )
    return scored_df, col(bits_col), col(length_col)


def _predict_language(bits: Column, languages: Sequence[str]) -> Column:
    labels = array(*map(lit, languages)).cast("array<string>")
    return get(labels, array_position(bits, array_min(bits)).cast("int") - 1)


def _confidence(bits: Column, length: Column, temperature: float) -> Column:
    def add_odds(acc: Column, model_bits: Column) -> Column:
        return acc + F.pow(2.0, (array_min(bits) - model_bits) * length / temperature)

    return try_divide(lit(1.0), aggregate(bits, lit(0.0), add_odds))


def _excess_cross_entropy(
    bits: Column, length: Column, language: Column, median_bits: dict[str, float]
) -> Column:
    """Return the relative excess over the language's median cross-entropy, damped for short texts."""
    median_map = create_map(
        *(lit(entry) for pair in median_bits.items() for entry in pair)
    )
    baseline = try_element_at(median_map.cast("map<string,double>"), language)
    return (try_divide(array_min(bits), baseline) - 1) * sqrt(
        length / (length + _NOISY_LENGTH)
    )
