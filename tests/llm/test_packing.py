"""Test sequence packing: document splitting, sequence validity and packing efficiency."""

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from mixprep.llm.grouping_ga import Island, repack_emptiest_bins
from mixprep.llm.packing import (
    EvolutionSettings,
    split_into_pieces,
    make_island_epoch_fn,
    pack_pieces,
    pack_sequences,
)
from mixprep.llm.queries import packed_documents
from tests.llm.corpora import (
    create_documents_df,
    pack_ids,
    get_physical_plan,
    create_malformed_documents_df,
)
from tests.support import rows_of, read_table_rows


def count_valid_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert all(end <= capacity for end in end_offsets.values())
    return len(end_offsets)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - length)
    return len(free_space)


def generate_triplet_lengths(num_bins):
    """Return length triplets that exactly fill ``num_bins`` bins of 1,000, a hard case for greedy packing."""
    rng = random.Random(1)
    pairs = [(rng.randint(380, 490), rng.randint(250, 260)) for _ in range(num_bins)]
    return [length for a, b in pairs for length in (a, b, 1000 - a - b)]


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def test_packs_all_pieces_no_worse_than_best_fit_decreasing(
    spark, corpus_dir, plain_ids
):
    expected = []
    for document in read_table_rows(corpus_dir, "documents"):
        ids = [*plain_ids(document["text"]), 0]
        boundaries = [0, *reversed(range(len(ids), 0, -2048))]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(pack_ids(ids[start:stop]))
            expected.append((document["doc_id"], piece, start, stop - start, checksum))
    rows = rows_of(packed_documents(spark, corpus_dir))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    greedy_bin_count = best_fit_decreasing([row["length"] for row in rows], 2048)
    assert count_valid_sequences(rows, 2048) <= greedy_bin_count


def test_genetic_algorithm_beats_best_fit_decreasing(spark):
    rows = rows_of(
        pack_pieces(create_pieces_df(spark, generate_triplet_lengths(40)), 1000)
    )
    assert (
        count_valid_sequences(rows, 1000)
        <= 42
        < best_fit_decreasing(generate_triplet_lengths(40), 1000)
    )


def test_crossover_injects_whole_bins_and_places_each_item_once():
    island = Island(np.array([6, 5, 4, 3, 2]), 10, np.random.default_rng(0))
    child = island.crossover(np.array([0, 1, 2, 0, 2]), np.array([0, 1, 0, 1, 1]))
    assert sorted(
        np.flatnonzero(child == bin_id).tolist() for bin_id in set(child)
    ) == [[0, 2], [1, 3, 4]]


def test_best_packing_migrates_to_next_island_in_ring():
    problem = {
        "pool": [0],
        "island": [2],
        "lengths": [sorted(generate_triplet_lengths(10), reverse=True)],
    }
    initial_table = pa.table(problem | {"bins": pa.array([None], pa.list_(pa.int32()))})
    *population, migrant = make_island_epoch_fn(0, 1000, EvolutionSettings(islands=3))(
        initial_table
    ).to_pylist()
    assert {row["island"] for row in population} == {2}
    assert migrant == min(population, key=lambda row: row["cost"]) | {"island": 0}


def test_multi_pool_packing_is_independent_of_input_partitioning(spark):
    rng = random.Random(2)
    pieces_df = create_pieces_df(
        spark, [rng.choice([37, rng.randint(1, 100)]) for _ in range(600)]
    )
    settings = EvolutionSettings(pool_pieces=100, offspring=5)
    first, second = (
        pack_pieces(pieces_df.repartition(n), 100, settings).collect() for n in (1, 5)
    )
    assert sorted(first) == sorted(second) and len(first) == 600
    count_valid_sequences(first, 100)


def test_packs_leftover_pieces_across_pools(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 30) for _ in range(400)]
    ids_expr = "cast(repeat(lpad(doc_id, 4), length) AS binary) AS ids"
    pieces_df = create_pieces_df(spark, lengths).selectExpr(
        "*", "0L AS start", ids_expr
    )
    settings = EvolutionSettings(pool_pieces=20, epochs=1)
    rows = rows_of(pack_pieces(pieces_df, 100, settings))
    assert count_valid_sequences(rows, 100) == -(-sum(lengths) // 100)

    expected = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row["offset"]):
        expected[row["sequence_id"]] += row["ids"]
    sequences_df = pack_sequences(pieces_df, 100, settings)
    assert sorted(
        (row.sequence_id, row.ids) for row in sequences_df.collect()
    ) == sorted(expected.items())
    final_plan = get_physical_plan(sequences_df).partition("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[[^]]*extract_ids#", final_plan)


def test_repacking_preserves_full_bins_and_does_not_add_bins():
    lengths = np.array([*generate_triplet_lengths(12), 1001])
    island = Island(lengths, 1001, np.random.default_rng(0))
    before = np.arange(len(lengths)) // 3 * 7
    after = repack_emptiest_bins(island, before, bins=99, population=4, offspring=2)
    assert set(after) == set(before) and after[-1] == before[-1]
    assert island.fills(after).max() == 1001 and best_fit_decreasing(lengths, 1001) > 13


def test_sequence_spans_locate_document_token_ids(spark, plain_ids):
    texts = ["one two three four five six seven", None, "a b c", "x"]
    sequences_df = pack_sequences(
        split_into_pieces(create_documents_df(spark, texts), 4, 0), 4
    )
    actual = sorted(
        (
            span.doc_id,
            span.piece,
            row.ids[4 * span.offset : 4 * (span.offset + span.length)],
        )
        for row in sequences_df.collect()
        for span in row.spans
    )
    assert [entry[:2] for entry in actual] == [(0, 0), (0, 1), (1, 0), (2, 0), (3, 0)]
    expected = (pack_ids([*plain_ids(text), 0]) for text in texts)
    assert b"".join(ids for _, _, ids in actual) == b"".join(expected)


def test_packs_null_ids_and_duplicate_rows(spark):
    rows = rows_of(
        pack_pieces(split_into_pieces(create_malformed_documents_df(spark), 8, 0), 8)
    )
    assert len(rows) == 6 and count_valid_sequences(rows, 8) == 3


def test_distributes_rows_with_same_id_across_pools(spark):
    pieces_df = spark.range(7_999).selectExpr(
        "NULL AS doc_id", "0 AS piece", "5L AS length"
    )
    packed_df = pack_pieces(pieces_df, 10, EvolutionSettings(pool_pieces=2_000))
    pool_sizes = [
        size
        for _, size in packed_df.groupBy(packed_df.sequence_id % 4).count().collect()
    ]
    assert sum(pool_sizes) == 7_999 and max(pool_sizes) < 4_000


def test_raises_on_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_pieces_df(spark, [5, 11, 0, None]), 10)
