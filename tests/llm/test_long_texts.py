"""Test that a text longer than any slice or batch is processed in full alongside short texts."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
import xxhash

from mixprep.llm import queries
from mixprep.llm.language import fit_language_identifier
from mixprep.llm.quality import fit_quality_classifier
from mixprep.llm.tokens import ENCODE_SLICE_BYTES
from tests.llm.corpora import create_documents_df, pack_ids, generate_text, write_corpus

OPENING, REST = (
    f" {generate_text(random.Random(1), 12_000, lang)}" for lang in ("aa", "bb")
)
# A slice-length prefix is mostly in the first language, but the full text is mostly in the second.
TEXTS = [" before", OPENING * 35 + REST * 40, " after"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    assert len(TEXTS[1]) > ENCODE_SLICE_BYTES
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(TEXTS)]
    return write_corpus(tmp_path_factory.mktemp("long-texts"), documents=documents)


@pytest.fixture(scope="module")
def ids(plain_ids):
    """Return the long text's token IDs. Each part starts a new word, so no token spans two parts."""
    return plain_ids(OPENING) * 35 + plain_ids(REST) * 40


def test_stores_all_tokens(spark, folder, ids):
    row = queries.stored_tokens(spark, folder).filter("doc_id = 1").first()
    assert row[1:] == (2, len(ids) + 1, zlib.crc32(pack_ids([*ids, 2])))


def test_packs_all_tokens(spark, folder, ids):
    pieces = queries.packed_documents(spark, folder).filter("doc_id = 1").collect()
    token_bytes = pack_ids([*ids, 0])
    assert sum(piece.length for piece in pieces) == len(ids) + 1
    for _, _, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(token_bytes[4 * start : 4 * (start + length)])


def test_bpe_round_trips_full_text(spark, folder, ids):
    digests = [
        hashlib.sha256(content).hexdigest()
        for content in (pack_ids(ids), TEXTS[1].encode())
    ]
    assert queries.bpe_digests(spark, folder).filter("doc_id = 1").first() == (
        1,
        len(ids),
        *digests,
    )


def test_simhash_uses_all_shingles(spark, folder):
    words = TEXTS[1].encode().lower().split()
    shingles = Counter(map(b" ".join, zip(words, words[1:], words[2:])))
    hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), count)
        for shingle, count in shingles.items()
    ]
    set_bit_counts = (
        sum(count for hash_, count in hashes if hash_ >> bit & 1) for bit in range(64)
    )
    expected = sum(
        (2 * count > shingles.total()) << bit
        for bit, count in enumerate(set_bit_counts)
    )
    row = queries.simhash_duplicates(spark, folder).filter("doc_id = 1").first()
    assert row.fingerprint == f"{expected:016x}"


def test_language_identifier_uses_full_text(spark):
    training_df = spark.createDataFrame(
        [(OPENING, "aa"), (REST, "bb")], ["text", "lang"]
    )
    documents_df = create_documents_df(spark, [TEXTS[1][: 3 << 20], TEXTS[1]])
    result_df = (
        fit_language_identifier(training_df)
        .identify(documents_df)
        .select("doc_id", "lang_pred")
    )
    assert sorted(result_df.collect()) == [(0, "aa"), (1, "bb")]


def test_quality_classifier_uses_full_text(spark):
    rng = random.Random(2)
    # Synthetic low-quality text generated for this test.
    junk_texts = ["### ".join(generate_text(rng, 80).split()) for _ in range(20)]
    training_df = create_documents_df(
        spark, [generate_text(rng, 200) for _ in range(100)] + junk_texts
    )
    documents_df = create_documents_df(
        spark, [OPENING * 35, OPENING * 35 + " ".join(junk_texts) * 800]
    )
    result_df = (
        fit_quality_classifier(training_df)
        .classify(documents_df)
        .select("doc_id", "kept")
    )
    assert sorted(result_df.collect()) == [(0, True), (1, False)]
