"""Ranked lexical search that scans the texts instead of building an inverted index.

All query terms go into one Aho-Corasick automaton, each wrapped in boundary characters so that it
matches only as a whole word. The automaton is broadcast and counts terms directly in the texts.
The first scan computes corpus statistics. In the second, every match adds its BM25 score to the
search items that contain the term, and each task emits only its top-k documents per item.

No per-document data is persisted or shuffled. Scores are integers, so they do not depend on
summation order.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    row_number,
    sha2,
    spark_partition_id,
)

from mixprep.llm.batches import (
    flatten_bytes,
    expand_ranges,
    lengths_to_offsets,
    cache_per_worker,
    split_by_size,
    segment_sums,
    slice_text_batches,
    configure_arrow_batch_size,
    sanitize_texts,
)
from mixprep.llm.ordering import with_running_totals
from mixprep.operators.daily import union_tables
from mixprep.session import materialize

_BOUNDARY = ord(" ")
# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
_TERM_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _TERM_BYTES else _BOUNDARY for byte in range(0x100)
).lower()

# The ahocorasick library recurses once per pattern character, so long patterns overflow the stack.
# Terms of at least this many bytes are matched by prefix, then resolved by looking up the full word.
_HEAD_BYTES = 256

# Batch sizes within a task, for matches and for scores or score contributions.
_MATCH_BATCH_SIZE = 1 << 19
_SCORE_BATCH_SIZE = 1 << 20
# Each item's per-task top-k results are pre-merged in this many buckets before the final merge.
_MERGE_LANES = 256

_HITS_SCHEMA = "item bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic.

    Attributes:
        k1_tenths: The term frequency saturation parameter k1, in tenths.
        b_percent: The document length normalization parameter b, in percent.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency, scaled by 1000 and rounded down."""
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_factors(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return length normalization factors: 100 at average length, higher for longer documents."""
        # The product overflows 64 bits in a large corpus, although the quotient does not.
        relative_lengths = (
            doc_lengths.astype(object)
            * (self.b_percent * num_docs)
            // max(total_terms, 1)
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturation(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term's weight."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


class TermCounts(NamedTuple):
    """Each text's length in terms, and sparse ``(text, term, count)`` entries sorted by ``text``."""

    lengths: np.ndarray
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


class ItemAutomaton:
    """Matches search item terms in texts and maps each term to the items that contain it."""

    def __init__(self, item_texts: Sequence[bytes]) -> None:
        postings: dict[bytes, list[int]] = {}
        for item, text in enumerate(item_texts):
            for term in dict.fromkeys(text.translate(_NORMALIZATION_TABLE).split()):
                postings.setdefault(term, []).append(item)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(postings):
            # Latin-1 maps each byte to one character, so match positions are byte offsets.
            self._automaton.add_word(
                f" {term.decode('latin-1')} "[: 1 + _HEAD_BYTES], term_id
            )
        self._automaton.make_automaton()
        self._is_long = np.array([len(term) >= _HEAD_BYTES for term in postings], bool)
        self._long_terms = {
            term: i for i, term in enumerate(postings) if self._is_long[i]
        }
        self.item_count = len(item_texts)
        self.term_count = len(postings)
        self.items_per_term = np.array(
            [len(items) for items in postings.values()], np.int64
        )
        self._first_item = lengths_to_offsets(self.items_per_term)
        self._items = np.fromiter(chain.from_iterable(postings.values()), np.int64)

    def items_of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated lists of items that contain each of ``term_ids``."""
        return self._items[
            expand_ranges(self._first_item[term_ids], self.items_per_term[term_ids])
        ]

    def count(self, texts: pa.Array) -> TermCounts:
        """Count terms in sanitized texts in one pass, aggregating matches in bounded batches."""
        data, offsets = flatten_bytes(texts)
        delimited = (
            np.insert(data, offsets, _BOUNDARY)
            .tobytes()
            .translate(_NORMALIZATION_TABLE)
        )
        starts = offsets + np.arange(len(offsets))
        in_term = np.frombuffer(delimited, np.uint8) != _BOUNDARY
        lengths = segment_sums(in_term[1:] & ~in_term[:-1], starts, np.int64)

        matches = (
            self._automaton.iter(delimited.decode("latin-1"))
            if self.term_count
            else iter(())
        )
        keys = counts = np.empty(0, np.int64)
        while len(batch := _read_match_batch(matches)):
            batch = self._whole_words(batch, delimited)
            text_idx = np.searchsorted(starts, batch[:, 0]) - 1
            new_keys, new_counts = np.unique(
                text_idx << 32 | batch[:, 1], return_counts=True
            )
            if len(keys):
                new_keys, inverse = np.unique(
                    np.concatenate([keys, new_keys]), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
            keys = new_keys
            counts = new_counts.astype(np.int64)
        return TermCounts(lengths, keys >> 32, keys & 0xFFFFFFFF, counts)

    def _whole_words(self, matches: np.ndarray, delimited: bytes) -> np.ndarray:
        """Resolve each prefix match to its full term, dropping it if the word is not a query term."""
        for i in np.flatnonzero(self._is_long[matches[:, 1]]):
            end = matches[i, 0]
            word = delimited[end + 1 - _HEAD_BYTES : delimited.index(_BOUNDARY, end)]
            matches[i, 1] = self._long_terms.get(word, -1)
        return matches[matches[:, 1] >= 0] if self._long_terms else matches


class CorpusStatistics(NamedTuple):
    """Corpus-level inputs to BM25.

    Attributes:
        documents: The number of documents with at least one term.
        terms: The total number of term occurrences.
        frequencies: The document frequency of each query term.
    """

    documents: int
    terms: int
    frequencies: np.ndarray


class _TopKAccumulator:
    """Tracks each item's ``top_k`` documents among those a task has scored so far."""

    def __init__(self, num_items: int, top_k: int) -> None:
        self.hits = pa.table(
            dict.fromkeys(("item", "doc_id", "score"), pa.array([], pa.int64()))
        )
        self._to_reach = np.ones(num_items, np.int64)
        self._top_k = top_k

    def admit(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Update the top-k hits from ``scores``, a document-by-item matrix."""
        text_idx, item = np.nonzero(scores >= self._to_reach)
        candidates = pa.table(
            [item, doc_ids.take(text_idx), scores[text_idx, item]],
            self.hits.column_names,
        )
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables([self.hits, candidates]).sort_by(sort_keys)
        item = ranked["item"].to_numpy()
        score = ranked["score"].to_numpy()
        rank = 1 + np.arange(len(item)) - np.searchsorted(item, item)
        self._to_reach[item[rank == self._top_k]] = score[rank == self._top_k]
        self.hits = ranked.filter(rank <= self._top_k)


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    top_k: int = 10,
    scorer: Bm25 = Bm25(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top-k documents.

    The full text is tokenized into runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lower-cased. Invalid UTF-8 bytes are treated as U+FFFD. Each item's terms are deduplicated.
    Only positive scores are returned, so null or empty items and documents never match. Ties are
    broken by ascending ``doc_id``, nulls last.

    Every row of ``documents`` counts as a document, including duplicates. Rows of ``items`` are
    deduplicated, and different texts with the same id (including null) are ranked separately.
    Other columns are ignored. If either input is empty, the result is empty.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        items: Search queries, as rows with ``item_id`` and ``text``.
        top_k: The maximum number of documents returned per item.
        scorer: The BM25 parameters.
        block_bytes: Items are searched in blocks of at most this much text plus one item, which
            bounds the data collected and broadcast. Each block scans all documents twice.
    """
    if min(top_k, block_bytes) < 1:
        raise ValueError("top_k and block_bytes must be at least 1")
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    texts = documents.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    distinct_items = items.select(
        "item_id", coalesce("text", lit("")).alias("text")
    ).distinct()
    hashed_items = materialize(distinct_items.withColumn("digest", sha2("text", 256)))
    # A fixed per-item overhead bounds the number of items in a block, even if they are empty.
    sizes = {"item": lit(1), "earlier_bytes": octet_length("text") + 16}
    indexed_items, totals = with_running_totals(
        hashed_items, ["item_id", "digest"], sizes
    )
    indexed_items = materialize(indexed_items)

    hits = [spark.createDataFrame([], _HITS_SCHEMA).limit(0)]
    for start in range(0, totals["earlier_bytes"], block_bytes):
        in_block = col("earlier_bytes").between(start, start + block_bytes - 1)
        block = (
            indexed_items.filter(in_block)
            .select("item", "text")
            .toArrow()
            .sort_by("item")
        )
        if len(block):
            hits.append(materialize(_search_block(texts, block, top_k, scorer)))
    top_hits = _select_top_k(union_tables(hits), ["item"], top_k)
    results = top_hits.join(indexed_items.select("item", "item_id"), "item")
    return results.select("item_id", "rank", "doc_id", "score")


def compute_corpus_statistics(
    documents: DataFrame, get_automaton: Callable[[], ItemAutomaton]
) -> CorpusStatistics:
    """Compute BM25 statistics in one scan. Each task emits at most one count per query term."""
    doc_count_idx, term_count_idx = -2, -1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = get_automaton()
        totals = np.zeros(automaton.term_count + 2, np.int64)
        for batch in slice_text_batches(batches, "text"):
            counts = automaton.count(sanitize_texts(batch["text"]))
            totals += np.bincount(counts.term, minlength=len(totals))
            totals[doc_count_idx] += np.count_nonzero(counts.lengths)
            totals[term_count_idx] += counts.lengths.sum()
        indices = np.concatenate(
            [[doc_count_idx, term_count_idx], np.flatnonzero(totals[:doc_count_idx])]
        )
        yield pa.record_batch({"term": indices, "n": totals[indices]})

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "term bigint, n bigint"
    )
    indices, sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("term").sum("n").toArrow()
    )
    totals = np.zeros(indices.max(initial=-1) + 3, np.int64)
    totals[indices] = sums
    return CorpusStatistics(
        int(totals[doc_count_idx]), int(totals[term_count_idx]), totals[:-2]
    )


def _search_block(
    documents: DataFrame, block: pa.Table, top_k: int, scorer: Bm25
) -> DataFrame:
    """Return a bounded superset of the top-k hits for each item in a block of consecutive items."""
    spark = documents.sparkSession
    first_item = block["item"][0].as_py()
    item_texts = (
        sanitize_texts(block["text"].combine_chunks()).cast(pa.binary()).to_pylist()
    )
    get_automaton = cache_per_worker(spark, lambda: ItemAutomaton(item_texts))
    num_docs, total_terms, doc_freqs = compute_corpus_statistics(
        documents, get_automaton
    )
    idf = spark.sparkContext.broadcast(scorer.weights(doc_freqs, num_docs))

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = get_automaton()
        accumulator = _TopKAccumulator(automaton.item_count, top_k)
        for batch in slice_text_batches(batches, "text"):
            counts = automaton.count(sanitize_texts(batch["text"]))
            factors = scorer.length_factors(counts.lengths, num_docs, total_terms)[
                counts.text
            ]
            term_scores = idf.value[counts.term] * scorer.saturation(
                counts.count, factors
            )
            for start, scores in _accumulate_item_scores(
                automaton, counts, term_scores
            ):
                accumulator.admit(batch["doc_id"][start:], scores)
        item_indices = pa.array(accumulator.hits["item"].to_numpy() + first_item)
        yield from accumulator.hits.set_column(0, "item", item_indices).to_batches()

    merge_bucket = spark_partition_id() % _MERGE_LANES
    hits = documents.mapInArrow(rank_partition, _HITS_SCHEMA).withColumn(
        "lane", merge_bucket
    )
    return _select_top_k(hits, ["item", "lane"], top_k).drop("lane", "rank")


def _accumulate_item_scores(
    automaton: ItemAutomaton, counts: TermCounts, term_scores: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Sum term scores per text and item, yielding each batch's first text index and score matrix."""
    fan_out = automaton.items_per_term[counts.term]
    num_items = automaton.item_count
    match_offsets = np.searchsorted(counts.text, np.arange(len(counts.lengths) + 1))
    cost_per_text = segment_sums(fan_out, match_offsets, np.int64) + num_items
    for start, stop in split_by_size(cost_per_text, _SCORE_BATCH_SIZE):
        batch = slice(match_offsets[start], match_offsets[stop])
        flat_indices = np.repeat(
            (counts.text[batch] - start) * num_items, fan_out[batch]
        )
        flat_indices += automaton.items_of(counts.term[batch])
        scores = np.zeros((stop - start) * num_items, np.int64)
        np.add.at(scores, flat_indices, np.repeat(term_scores[batch], fan_out[batch]))
        yield start, scores.reshape(-1, num_items)


def _select_top_k(
    hits: DataFrame, partition_cols: Sequence[str], top_k: int
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= top_k
    )


def _read_match_batch(matches: Iterator[tuple[int, int]]) -> np.ndarray:
    """Read the next batch of matches as rows of (end position, term id)."""
    flat = chain.from_iterable(islice(matches, _MATCH_BATCH_SIZE))
    return np.fromiter(flat, np.int64).reshape(-1, 2)
