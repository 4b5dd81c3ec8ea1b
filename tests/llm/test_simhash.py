"""Tests for SimHash near-duplicate detection against a brute-force all-pairs reference."""

import itertools
import random
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, expr, lit, md5, when

from mixprep.llm.components import find_component_roots
from mixprep.llm.hamming import (
    allocate_thresholds,
    fit_probe_planner,
    group_correlated_bits,
)
from mixprep.llm.queries import read_corpus, simhash_duplicates
from mixprep.llm.shingles import shingle_hashes, words
from mixprep.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    simhash_components,
    simhash_fingerprints,
    text_fingerprint,
)
from mixprep.llm.tiles import with_tile_id
from mixprep.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tests.llm.corpora import (
    create_documents_df,
    reference_connected_components,
    get_physical_plan,
    create_malformed_documents_df,
)
from tests.support import assert_same_rows, rows_of, session_settings, read_table_rows


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_duplicate_groups(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def flip_random_bits(rng, fingerprint, num_flips, among=64):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(among), num_flips))


def test_duplicate_groups_match_all_pairs_reference(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents")
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in documents
    }
    groups = reference_duplicate_groups(fingerprints, 3)
    assert sorted(
        map(tuple, simhash_duplicates(spark, corpus_dir).collect())
    ) == sorted(
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    documents_df = create_documents_df(spark, [" One\tÉTÉ\x0b\r\nx\xa0y "])
    assert (
        simhash_fingerprints(documents_df)
        .filter("fingerprint = xxhash64('one ÉtÉ x\xa0y')")
        .count()
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_text_fingerprint_matches_spark_shingles_for_any_window_size(spark, size):
    rng = random.Random(size)
    fragments = [
        "a",
        "bc",
        "é",
        "long" * 5,
        " ",
        " ",
        "\t\x0b\x0c\r\n",
        "\x1c",
        "\x85",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(60)]
    hashed_df = create_documents_df(spark, texts).select(
        "text", shingle_hashes(words("text"), size)
    )
    for text, hashes in hashed_df.collect():
        bit_counts = (sum(hash_ >> bit & 1 for hash_ in hashes) for bit in range(64))
        expected = signed(
            sum(
                (2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts)
            )
        )
        assert {text_fingerprint(text.encode(), size, n) for n in (1, 4, 30, 999)} == {
            expected
        }


def test_fingerprint_peak_memory_is_below_text_size():
    text = b" ".join(b"%d" % number for number in range(1_000_000))
    tracemalloc.start()
    text_fingerprint(text, 3)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text)


@pytest.mark.parametrize(
    ("distance", "parts"), [(3, None), (3, 2), (3, 6), (0, None), (6, None)]
)
def test_components_match_reference_for_chains_and_skewed_buckets(
    spark, distance, parts
):
    rng, fingerprints = random.Random(distance), []
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            fingerprints.append(
                flip_random_bits(
                    rng,
                    fingerprints[-1],
                    rng.choice([distance, distance, distance + 1]),
                )
            )
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randrange(9), among=24)
        for _ in range(400)
    ]
    rng.shuffle(fingerprints)
    df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    with session_settings(
        spark, {BROADCAST_LIMIT_SETTING: "0", ROWS_PER_SALT_SETTING: "10"}
    ):
        actual = fingerprint_components(df, distance, parts, tile_rows=16).collect()
    expected = reference_duplicate_groups(dict(enumerate(fingerprints)), distance)
    assert sorted((row.doc_id, row.component_id) for row in actual) == sorted(
        expected.items()
    )


def test_threshold_allocation_minimises_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(3, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for i, allocation in enumerate(allocate_thresholds(costs).T):
        assert tuple(allocation) == min(
            valid_allocations, key=lambda t: costs[range(3), np.add(t, 1), i].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(2)
    bits = np.tile(rng.random((4000, 4)) < 0.5, 16) ^ (rng.random((4000, 64)) < 0.2)
    partitions = group_correlated_bits(bits.T.astype(float) @ bits / len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_planner_skips_bit_partition_where_fingerprint_has_hot_key(spark):
    rng = random.Random(3)
    skewed = [signed(rng.getrandbits(42) << 22) for _ in range(20_000)]
    uniform = [signed(rng.getrandbits(64)) for _ in range(5_000)]
    planner = fit_probe_planner(
        spark.createDataFrame(zip(skewed + uniform), "node long"), 3
    )
    (hot_partition,) = [
        i for i, bits in enumerate(planner.partitions) if bits.max() < 22
    ]
    assert (
        allocate_thresholds(planner.costs(np.array(skewed)))[hot_partition] == -1
    ).all()
    assert (
        allocate_thresholds(planner.costs(np.array(uniform)))[hot_partition] >= 0
    ).mean() > 0.99


@pytest.mark.parametrize("estimated", [False, True], ids=["counted", "estimated"])
def test_each_pair_in_skewed_bucket_joins_in_exactly_one_small_tile(spark, estimated):
    roles = {"stored": col("id") < 200, "probing": col("id") >= 90}
    df = spark.range(300).withColumns({"bucket": lit(0), **roles})
    sample_df = (
        df.filter("id % 16 = 0").withColumn("weight", lit(16)) if estimated else None
    )
    tiled_df = with_tile_id(df, ["bucket"], "id", 20, sample_df)
    join_sides = (
        tiled_df.filter(role).select("tile", col("id").alias(role)) for role in roles
    )
    pairs = (
        next(join_sides)
        .join(next(join_sides), "tile")
        .select("stored", "probing")
        .collect()
    )
    assert sorted(map(tuple, pairs)) == list(
        itertools.product(range(200), range(90, 300))
    )
    assert max(size for _, size in tiled_df.groupBy("tile").count().collect()) < 80


def test_finds_component_roots_of_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (400, 400),
    ]
    roots = dict(
        find_component_roots(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def test_deduplication_keeps_first_document_of_each_group_unchanged(
    spark, odd_corpus_dir
):
    documents = read_table_rows(odd_corpus_dir, "documents")
    groups = reference_duplicate_groups(
        {d["doc_id"]: reference_fingerprint(d["text"]) for d in documents}, 3
    )
    actual = rows_of(drop_near_duplicates(read_corpus(spark, odd_corpus_dir)))
    assert_same_rows(
        actual, [d for d in documents if groups[d["doc_id"]] == d["doc_id"]]
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    documents_df = create_malformed_documents_df(spark)
    assignments = [
        (row.doc_id, row.component_id)
        for row in simhash_components(documents_df).collect()
    ]
    assert sorted(assignments, key=str) == [(3, 3), *[(7, 7)] * 3, *[(None, None)] * 2]
    retained_ids = [
        row.doc_id
        for row in drop_near_duplicates(documents_df).select("doc_id").collect()
    ]
    assert sorted(retained_ids, key=str) == [3, 7, 7, None, None]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, ["one text", "One  text", "another"])
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]


def test_heavily_duplicated_row_is_partially_aggregated_before_shuffle(spark):
    doc_id = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("doc_id")
    documents_df = (
        spark.range(300)
        .select(doc_id)
        .withColumns(
            {
                "text": md5((col("doc_id") % 150).cast("string")),
                "row": expr("map('a', doc_id)"),
            }
        )
    )
    no_broadcast_settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast_settings):
        deduplicated_df = drop_near_duplicates(documents_df)
        assert "partial_first" in get_physical_plan(
            deduplicated_df
        ) and "Window" not in get_physical_plan(deduplicated_df)
        actual = sorted((row.doc_id, row.row["a"]) for row in deduplicated_df.collect())
    assert actual == [
        (doc_id, doc_id) for doc_id in range(150) if doc_id % 3 or doc_id == 0
    ]
