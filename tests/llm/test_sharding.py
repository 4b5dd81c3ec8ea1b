"""Tests for Hilbert sharding: curve correctness, shard balance and file pruning."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from mixprep.llm.ordering import KeyRanges, with_running_totals
from mixprep.llm.queries import sharded_documents
from mixprep.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    quantise_by_rank,
    read_shards,
    find_overlapping_shards,
    write_shards,
)
from tests.llm.corpora import create_malformed_documents_df
from tests.support import rows_of, session_settings, read_table_rows


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_and_ordered_by_curve_index(spark, corpus_dir):
    rows = rows_of(sharded_documents(spark, corpus_dir))
    texts = {
        d["doc_id"]: (d["text"] or "").encode()
        for d in read_table_rows(corpus_dir, "documents")
    }
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    counts = [sum(row["shard"] == shard for row in rows) for shard in range(16)]
    assert sum(counts) == len(texts) and max(counts) - min(counts) <= 1
    assert_contiguous_slots(rows)
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert sorted_rows == sorted(
        rows, key=lambda row: (row["curve_index"], row["doc_id"])
    )


def decode_curve_index(index, dimensions, bits):
    """Return the cell coordinates of a Hilbert index by inverting the transform bit by bit."""
    gray_code = f"{index ^ index >> 1:0{dimensions * bits}b}"
    cell = [int(gray_code[axis::dimensions], 2) for axis in range(dimensions)]
    for level in range(1, bits):
        low_mask = (1 << level) - 1
        for axis in reversed(range(dimensions)):
            if cell[axis] >> level & 1:
                cell[0] ^= low_mask
            else:
                swap_mask = (cell[0] ^ cell[axis]) & low_mask
                cell[0] ^= swap_mask
                cell[axis] ^= swap_mask
    return tuple(cell)


def reference_rank_cells(values):
    """Quantise each value into one of 256 cells by its midrank, with nulls sorted first."""
    keys = [(value is not None, value) for value in values]
    doubled_midranks = (
        2 * sum(other < key for other in keys) + keys.count(key) for key in keys
    )
    return [
        doubled_midrank * 256 // (2 * len(keys)) for doubled_midrank in doubled_midranks
    ]


def test_shards_and_slots_match_reference_implementation(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents")
    actual = {row.doc_id: row for row in sharded_documents(spark, corpus_dir).collect()}
    axes = (
        reference_rank_cells([row[name] for row in documents])
        for name in ("lang", "source", "n_chars")
    )
    index_by_cell = {
        decode_curve_index(row.curve_index, 3, 8): row.curve_index
        for row in actual.values()
    }
    curve_order = sorted(
        (index_by_cell[cell], row["doc_id"]) for cell, row in zip(zip(*axes), documents)
    )
    next_slot = Counter()
    for rank, (_, doc_id) in enumerate(curve_order):
        shard = rank * 16 // len(curve_order)
        assert (actual[doc_id].shard, actual[doc_id].slot) == (shard, next_slot[shard])
        next_slot[shard] += 1


def test_quantise_by_rank_uses_exact_midrank(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 5, 5, rng.randrange(1000)]) for _ in range(900)]
    df = spark.createDataFrame([(value,) for value in values], "x int")
    sort_keys = [-1 if value is None else value for value in values]
    for value, cell in df.select(
        coalesce("x", lit(-1)), quantise_by_rank(df, "x", 5)
    ).collect():
        doubled_midrank = 2 * sum(
            other < value for other in sort_keys
        ) + sort_keys.count(value)
        assert cell == doubled_midrank * 32 // (2 * len(values))


def test_shards_can_be_balanced_by_size(spark):
    df = spark.range(600).selectExpr(
        "id AS doc_id", "id % 7 AS x", "1 + id * id % 97 AS bytes"
    )
    rows = rows_of(assign_hilbert_shards(df, ["x", "bytes"], 5, size=col("bytes")))
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["bytes"]
    assert all(abs(sizes[shard] - sizes.total() / 5) < 97 for shard in range(5))
    assert_contiguous_slots(rows)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    df = spark.range(4096).selectExpr("id AS doc_id", "id % 64 AS x", "id div 64 AS y")
    write_shards(assign_hilbert_shards(df, ["x", "y"], 16), ["x", "y"], str(tmp_path))
    for bounds, expected_shards, expected_rows in [
        ({"x": (3, 9)}, 4, 7 * 64),
        ({"y": (50, 60)}, 4, 11 * 64),
        ({"x": (3, 9), "y": (50, 60)}, 1, 77),
        ({"x": (70, 80)}, 0, 0),
    ]:
        assert (
            len(find_overlapping_shards(spark, str(tmp_path), bounds))
            == expected_shards
        )
        assert read_shards(spark, str(tmp_path), bounds).count() == expected_rows


def test_null_ids_and_duplicate_rows_get_unique_slots(spark):
    rows = rows_of(
        assign_hilbert_shards(create_malformed_documents_df(spark), ["lang"], 4).drop(
            "text"
        )
    )
    assert len(rows) == 6
    assert_contiguous_slots(rows)


def test_hot_key_is_split_across_ranges_with_exact_running_totals(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS hot", "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        sizes = df.groupBy(KeyRanges(df, ["hot", "id"]).index).count().collect()
        running_totals_df, totals = with_running_totals(
            df, ["hot", "id"], {"before": col("id")}
        )
        rows = sorted(running_totals_df.collect())
    assert len(sizes) == 12 and max(size for _, size in sizes) < 500
    expected = list(itertools.accumulate((row.id for row in rows), initial=0))
    assert [row.before for row in rows] + [totals["before"]] == expected


def test_key_ranges_balance_load_when_large_rows_are_clustered(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 1000, 200, 1) AS bytes")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        ranges = KeyRanges(df, ["id"], col("bytes"))
    loads = [load for _, load in df.groupBy(ranges.index).sum("bytes").collect()]
    assert len(loads) == 12 and max(loads) < sum(loads) / 8


def test_duplicate_rows_are_spread_across_partitions_with_unique_slots(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, null, id) AS doc_id", "1 AS x")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        rows = rows_of(
            assign_hilbert_shards(df, ["x"], 5).withColumn("task", spark_partition_id())
        )
    assert max(Counter(row["task"] for row in rows).values()) < 500
    assert Counter(row["shard"] for row in rows) == dict.fromkeys(range(5), 600)
    assert_contiguous_slots(rows)
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["doc_id"] for row in sorted_rows] == [None] * 1000 + [
        n for n in range(3000) if n % 3
    ]
