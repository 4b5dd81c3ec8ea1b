"""Test threshold-scaled sketches against a reference built from sets of shingle hashes."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from mixprep.llm.fingerprints import (
    ScaledSketch,
    estimate_jaccard_similarity,
    sketch_to_hex,
)
from mixprep.llm.queries import document_sketches, read_corpus
from tests.llm.corpora import (
    create_documents_df,
    get_physical_plan,
    generate_text,
    create_malformed_documents_df,
)
from tests.support import session_settings, read_table_rows

SKETCHES = ScaledSketch()


def reference_sketch(text):
    words = (text or "").lower().encode().split()
    shingles = (
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    hashes = sorted(
        {xxhash.xxh64_intdigest(shingle, seed=42) >> 1 for shingle in shingles}
    )
    return [hash_ for hash_ in hashes if hash_ < 2**63 // 8] or hashes[:1]


def test_sketch_contains_all_hashes_below_threshold(spark, corpus_dir):
    sketched_df = SKETCHES.with_sketch(read_corpus(spark, corpus_dir))
    result_df = sketched_df.select("doc_id", "sketch", sketch_to_hex("sketch"))
    expected = (
        (d["doc_id"], reference_sketch(d["text"]))
        for d in read_table_rows(corpus_dir, "documents")
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (doc_id, sketch, "".join(map("{:016x}".format, sketch)))
        for doc_id, sketch in expected
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    rng = random.Random(1)
    quote = generate_text(rng, 1500)
    unrelated = generate_text(rng, 1500)
    book = generate_text(rng, 60_000)
    pairs = [
        (quote, f"{book} {quote}"),
        (f"{quote} {unrelated}", f"{quote} {book}"),
        (unrelated, book),
    ]
    pairs += [(None, " "), ("hi", "hi"), ("hi", "ho")]
    texts_df = spark.createDataFrame(pairs, "a string, b string")
    sketched_df = texts_df.select(
        *(SKETCHES.of_text(name).alias(name) for name in "ab")
    )
    estimates_df = sketched_df.select(
        SKETCHES.containment("a", "b"), estimate_jaccard_similarity("a", "b")
    )
    containment, jaccard = zip(*estimates_df.collect())
    assert containment[:4] == (
        1,
        pytest.approx(0.5, abs=0.08),
        pytest.approx(0, abs=0.02),
        None,
    )
    assert max(jaccard[:3]) < 0.04 and jaccard[3:] == (1, 1, 0)


def test_merged_sketch_equals_sketch_of_shingle_union(spark):
    rng = random.Random(2)
    first, second, unrelated = (generate_text(rng, 500) for _ in range(3))
    union = sorted({*reference_sketch(first), *reference_sketch(second)})
    sketch_cols = (SKETCHES.of_text(lit(text)) for text in (first, second))
    assert spark.range(1).select(SKETCHES.merged(*sketch_cols)).first()[0] == union

    documents_df = create_documents_df(spark, [first, second, first])
    corpus_sketch_df = SKETCHES.merge_groups(SKETCHES.with_sketch(documents_df))
    assert sorted(row.hash for row in corpus_sketch_df.collect()) == union
    probes_df = SKETCHES.with_sketch(
        create_documents_df(spark, [second, unrelated, None])
    )
    assert sorted(SKETCHES.containment_in(probes_df, corpus_sketch_df).collect()) == [
        (0, 1),
        (1, 0),
        (2, None),
    ]


def test_sketches_all_malformed_rows(spark):
    sizes = (
        SKETCHES.with_sketch(create_malformed_documents_df(spark))
        .select(F.size("sketch"))
        .collect()
    )
    assert sorted(size for (size,) in sizes) == [0] + [1] * 5


def test_compares_adjacent_sketches_and_flags_short_documents(spark, corpus_dir):
    documents = sorted(
        read_table_rows(corpus_dir, "documents"), key=lambda row: -row["doc_id"]
    )
    sketches = [set(reference_sketch(row["text"])) for row in documents]
    expected = []
    for row, sketch, next_sketch in zip(
        documents, sketches, sketches[1:] + sketches[:1]
    ):
        jaccard = (
            len(sketch & next_sketch) / len(sketch | next_sketch)
            if sketch or next_sketch
            else 1
        )
        expected.append((row["doc_id"], jaccard, max(sketch, default=0) >= 2**63 // 8))
    result_df = document_sketches(spark, corpus_dir).drop("fingerprint")
    assert sorted(result_df.collect()) == sorted(expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


@pytest.mark.parametrize("crowd", [2, 300])
def test_pairs_null_and_duplicate_ids_with_next_document(spark, crowd):
    rows = [(n, f"text {n}") for n in range(100)] + [(None, "no id"), (None, "")]
    rows += [(doc_id, f"text {n % 7}") for n in range(crowd) for doc_id in (50, None)]

    def sort_key(row):
        signed_hash = int.from_bytes(
            xxhash.xxh64_digest(row[1].encode(), 42), signed=True
        )
        return -1 if row[0] is None else row[0], signed_hash

    sorted_rows = sorted(rows, key=sort_key, reverse=True)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        paired_df = SKETCHES.beside_next(
            spark.createDataFrame(rows, "doc_id bigint, text string")
        )
        actual = paired_df.select(
            "doc_id", "text", "next_text", spark_partition_id()
        ).collect()
    expected = [
        (*row, text)
        for row, (_, text) in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert max(Counter(row[3] for row in actual).values()) < len(rows) / 4
