"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from mixprep.llm.batches import map_text_batches
from mixprep.llm.components import with_component_id
from mixprep.llm.hamming import find_hamming_edges
from mixprep.operators.joins import skew_aware_join, broadcast_if_small
from mixprep.session import get_fixed_partition_count, materialize

# Matches the seed of Spark's ``xxhash64`` so that fingerprints can be verified in SQL.
HASH_SEED = 42

# Approximate number of bytes of a text to split into words at a time.
WINDOW_BYTES = 1 << 17

_WHITE_SPACE = re.compile(rb"\s")


def simhash_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each text as a signed integer.

    The full text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of
    ``shingle_words`` consecutive words (or all words, if there are fewer) is joined with spaces and
    hashed with XXH64. A fingerprint bit is 1 if it is set in more than half of the hashes, counting
    duplicates, so ties give 0. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        return [
            pa.array(
                [text_fingerprint(text, shingle_words) for text in raw_texts],
                pa.int64(),
            )
        ]

    texts = documents.select("doc_id", "text")
    return map_text_batches(
        texts, "fingerprint bigint", fingerprint_batch, keep_text=False
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = 3,
    num_parts: int | None = None,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's min id).

    Identical fingerprints collapse into one node, so any number of duplicates costs the same as one
    document. See ``find_hamming_edges`` for the search and its tuning parameters, which do not
    affect recall.
    """
    doc_nodes = materialize(
        fingerprints.select("doc_id", col("fingerprint").alias("node"))
    )
    nodes = doc_nodes.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    # Each of these small rows explodes into many probes, so the partitions must not be coalesced.
    nodes = materialize(
        nodes.repartition(get_fixed_partition_count(doc_nodes.sparkSession), "node")
    )
    edges = find_hamming_edges(nodes, max_distance, num_parts, tile_rows)
    labels = with_component_id(nodes, edges).select("node", "component_id")
    labelled = skew_aware_join(doc_nodes, labels, ["node"], spread_by="doc_id")
    return labelled.select("doc_id", col("node").alias("fingerprint"), "component_id")


def simhash_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Texts are
    never truncated, and duplicate rows are preserved. Rows with a null id are matched normally, but
    ``component_id`` is null only if the component has no non-null id. Other columns are ignored.
    Empty input produces empty output.
    """
    return fingerprint_components(
        simhash_fingerprints(documents, shingle_words), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component from ``simhash_components``.

    The row with the smallest id is kept, with nulls last. Exact duplicates are reduced to one row.

    Texts are not shuffled if there are no duplicate rows and the keys to drop are small enough to
    broadcast. Otherwise they are shuffled once, after map-side deduplication.
    """
    key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    texts = documents.select(key.alias("doc_id"), "text")
    components = simhash_components(texts, shingle_words, max_distance)
    is_first = (col("doc_id") == col("component_id")).alias("is_first")
    key_counts = components.groupBy(col("doc_id").alias("key"), is_first).count()
    is_exact_duplicate = col("count") > 1
    duplicate_keys = materialize(
        key_counts.filter(~col("is_first") | is_exact_duplicate)
    )

    keyed_rows = documents.select(key.alias("key"), struct("*").alias("row"))
    if duplicate_keys.filter(is_exact_duplicate).count():
        keyed_rows = keyed_rows.dropDuplicates(["key"])
    keys_to_drop = broadcast_if_small(
        duplicate_keys.filter(~col("is_first")).select("key")
    )
    return keyed_rows.join(keys_to_drop, "key", "left_anti").select("row.*")


def text_fingerprint(
    text: bytes, shingle_words: int, window_bytes: int = WINDOW_BYTES
) -> int:
    """Compute a text's SimHash, holding only one window of words and hashes in memory at a time."""
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_windows(text, shingle_words, window_bytes):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_hashes += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_hashes // 2), "little", signed=True
    )


def _iter_shingle_windows(
    text: bytes, shingle_words: int, window_bytes: int
) -> Iterator[Iterator[bytes]]:
    """Yield the shingles that end in each window of a text. Windows end at whitespace."""
    words, num_words, start = [], 0, 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + window_bytes)
        stop = separator.end() if separator else len(text)
        new_words = text[start:stop].lower().split()
        words, num_words, start = (
            words[max(len(words) + 1 - shingle_words, 0) :] + new_words,
            num_words + len(new_words),
            stop,
        )
        yield map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])
