"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mixprep.llm import pivot_index
from mixprep.llm.pivot_index import PivotSettings, embedding_components
from mixprep.llm.queries import embedding_duplicates
from tests.llm.corpora import generate_clustered_vectors, reference_connected_components
from tests.support import read_table_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_dedup_result(rows):
    normalized = {}
    for row in rows:
        vector = np.array(row["embedding"] or [], float)
        if row["label"] is not None and np.isfinite(vector).all() and vector.any():
            normalized[row["vec_id"]] = (
                row["label"],
                len(vector),
            ), vector / np.linalg.norm(vector)
    edges = [
        (a, b)
        for a, b in itertools.combinations(normalized, 2)
        if normalized[a][0] == normalized[b][0]
        and normalized[a][1] @ normalized[b][1] >= 0.98
    ]
    degrees = Counter(itertools.chain(*edges))
    component_ids = reference_connected_components(
        [row["vec_id"] for row in rows], edges
    )
    return sorted(
        (node, degrees[node], root, node == root)
        for node, root in component_ids.items()
    )


def create_vectors_df(spark, vectors):
    ids = np.arange(len(vectors))
    table = pa.table({"vec_id": ids, "embedding": list(vectors), "label": 0 * ids})
    return spark.createDataFrame(table, VECTOR_SCHEMA)


def test_embedding_duplicates_match_brute_force(spark, corpus_dir):
    actual = sorted(map(tuple, embedding_duplicates(spark, corpus_dir).collect()))
    assert actual == reference_dedup_result(read_table_rows(corpus_dir, "embeddings"))


def measure_recall(spark, vectors, cluster_size, settings=PivotSettings()):
    """Return edge recall for vectors where about half of each cluster's pairs meet the threshold."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    blocks = np.array_split(normalized, 10)
    true_degrees = np.concatenate(
        [(block @ normalized.T >= 0.98).sum(axis=1) - 1 for block in blocks]
    )
    rows = sorted(
        embedding_components(
            create_vectors_df(spark, vectors), settings=settings
        ).collect()
    )
    actual_degrees = np.array([row.n_links for row in rows])
    assert (
        0.3 < true_degrees.mean() / (cluster_size - 1) < 0.7
        and (actual_degrees <= true_degrees).all()
    )
    return actual_degrees.sum() / true_degrees.sum()


def generate_near_threshold_vectors(num_clusters, cluster_size, dim):
    return generate_clustered_vectors(
        np.random.default_rng(1), num_clusters, cluster_size, 0.1424 / dim**0.5, dim
    )


@pytest.fixture
def postings(monkeypatch):
    """Capture the inverted list entries of each search that a test runs."""
    captured = []
    original_map_tiles = pivot_index.map_tiles

    def map_tiles_spy(df, *args):
        captured.append(df.select("width", "list", "node", "core").toPandas())
        return original_map_tiles(df, *args)

    monkeypatch.setattr(pivot_index, "map_tiles", map_tiles_spy)
    return captured


@pytest.mark.parametrize(
    ("clusters", "size", "width"), [(1500, 3, 64), (3, 500, 64), (700, 3, 768)]
)
def test_recall_is_high_near_similarity_threshold(spark, clusters, size, width):
    assert (
        measure_recall(
            spark, generate_near_threshold_vectors(clusters, size, width), size
        )
        >= 0.98
    )


def test_recall_is_high_with_signal_in_trailing_dimensions(spark):
    noise = np.random.default_rng(2).normal(0, 1e-5, (600, 4096))
    assert (
        measure_recall(
            spark, np.hstack([noise, generate_near_threshold_vectors(300, 2, 1024)]), 2
        )
        >= 0.98
    )


def test_inverted_list_size_is_bounded_when_pivots_are_capped(spark, postings):
    settings = PivotSettings(max_pivots=48, list_rows=100)
    assert (
        measure_recall(
            spark, generate_near_threshold_vectors(3_000, 3, 64), 3, settings
        )
        >= 0.98
    )
    # Without list splitting, the 36,000 entries would fall into at most 48 lists.
    assert postings[0].groupby("list").size().max() <= 101


@pytest.mark.parametrize("min_shared", [2, 4])
def test_splitting_inverted_lists_does_not_change_results(spark, postings, min_shared):
    vectors_df = create_vectors_df(spark, generate_near_threshold_vectors(400, 3, 64))
    results = []
    for list_rows in (1_200, 5):
        settings = PivotSettings(6, 1, min_shared, max_pivots=24, list_rows=list_rows)
        results.append(
            sorted(embedding_components(vectors_df, settings=settings).collect())
        )
    assert postings[1]["list"].nunique() > postings[0]["list"].nunique()
    assert results[1] == results[0]


def test_vectors_of_different_dimension_do_not_affect_other_rows(
    spark, postings, monkeypatch
):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [
            generate_clustered_vectors(rng, 1, 200, 0.002),
            generate_clustered_vectors(rng, 200, 1, 0),
        ]
    )
    vectors_df = create_vectors_df(spark, vectors)
    wider_rows = [(-1, [1.0] * 33, 0), (-2, [2.0] * 33, 0)]
    baseline = embedding_components(vectors_df).collect()
    # Only the 32-dimensional pivots fit within the limit, so the wider vectors need a separate pass.
    monkeypatch.setattr(pivot_index, "MAX_PIVOT_VALUES", 81 * 32)
    mixed = embedding_components(
        vectors_df.union(spark.createDataFrame(wider_rows, VECTOR_SCHEMA))
    ).collect()
    assert sorted(mixed) == [(-2, 1, -2, True), (-1, 1, -2, False), *sorted(baseline)]
    before, after = (
        set(map(tuple, entries.query("width == 32").to_numpy())) for entries in postings
    )
    assert before == after and postings[1].query("0 <= node < 200")["core"].all()


@pytest.mark.parametrize(
    "noise", [0.005, 0.012], ids=["all in the core", "half in the core"]
)
def test_counts_each_edge_once_when_cluster_spans_tiles(spark, noise):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            generate_clustered_vectors(rng, 1, 150, noise),
            generate_clustered_vectors(rng, 300, 1, 0),
        ]
    )
    vectors_df = create_vectors_df(spark, vectors)
    actual = embedding_components(
        vectors_df, settings=PivotSettings(tile_rows=32)
    ).collect()
    assert sorted(map(tuple, actual)) == reference_dedup_result(
        [row.asDict() for row in vectors_df.collect()]
    )


def test_counts_edges_in_large_dense_cluster_without_enumerating_pairs(spark):
    embedding_expr = "array(1, 1e-9 * id, 1e-5 * (id % 7)) AS embedding"
    result_df = embedding_components(
        spark.range(100_000).selectExpr("id vec_id", embedding_expr, "0 label")
    )
    assert result_df.groupBy("n_links", "component_id").count().collect() == [
        (99_999, 0, 100_000)
    ]


def test_handles_null_ids_duplicate_rows_and_extreme_magnitudes(spark):
    rows = [(None, [1.0, 1.0], 0), *[(4, [1.0, 1.0], 0)] * 2, (2, [1e300, 1e300], 0)]
    actual = (
        embedding_components(spark.createDataFrame(rows, VECTOR_SCHEMA))
        .orderBy("vec_id")
        .collect()
    )
    assert actual == [(None, 0, None, True), (2, 2, 2, True), *[(4, 2, 2, False)] * 2]
