"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the list of its nearest pivots, nearest first. The vector is added to the
posting lists of the first few. Two vectors in the same list are a candidate pair if their
signatures share enough pivots, and candidates are verified by cosine similarity. See Amato and
Savino, "Approximate similarity search in metric spaces using inverted files" (2008). Each vector
width (dimensionality) has its own pivots, which use all of the vector's components.

The vectors within half the threshold angle of a pivot form its *core*. By the triangle inequality
they all match each other and no other core, so they are counted instead of compared pairwise. This
keeps the cost linear when a large fraction of the table consists of near-duplicates of one vector.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    xxhash64,
)

from mixprep.llm.batches import build_list_array, flatten_lists, cache_per_worker
from mixprep.llm.components import find_component_roots, compute_spanning_edges
from mixprep.llm.pivot_lists import with_posting_lists
from mixprep.llm.tiles import map_tiles
from mixprep.operators.daily import union_tables
from mixprep.operators.joins import skew_aware_join
from mixprep.session import get_fixed_partition_count, materialize

# Maximum number of values in a group of pivots that is sampled and broadcast together (32 MB).
MAX_PIVOT_VALUES = 1 << 23

_SIMILARITY_BATCH_SIZE = 1 << 21
# Exceeds the rounding error of a single-precision cosine similarity.
_PRECISION_MARGIN = 1e-4


@dataclass(frozen=True)
class PivotSettings:
    """Index parameters that trade recall against compute cost.

    Attributes:
        signature: Number of nearest pivots in a vector's signature.
        posted: Number of those pivots whose posting lists the vector is added to.
        min_shared: Minimum number of pivots that the signatures of a candidate pair must share.
        max_pivots: Maximum size of the sample that each width's pivots are selected from. The
            sample grows with the square root of the vector count, up to this limit or
            ``MAX_PIVOT_VALUES``.
        list_rows: Longer posting lists are split on additional pivots; see ``with_posting_lists``.
        tile_rows: Longer posting lists are compared in tiles of about this many vectors per side,
            or the average number of vectors per task if that is smaller.
    """

    signature: int = 12
    posted: int = 4
    min_shared: int = 5
    max_pivots: int = 65_536
    list_rows: int = 4_096
    tile_rows: int = 512


def fit_pivots(
    vectors: DataFrame, threshold: float, max_pivots: int
) -> Iterator[dict[int, np.ndarray]]:
    """Yield unit-length pivots keyed by vector width.

    ``vectors`` is a materialized table of distinct ``vector``, ``width`` and ``node``. Widths are
    batched into groups of at most ``MAX_PIVOT_VALUES`` values; there is usually only one group.

    Pivots are at least twice the threshold angle apart. Otherwise a large cluster of
    near-duplicates would contribute many pivots, which its members would rank inconsistently.
    Such a cluster gets a single pivot, at the centroid of its sampled members.
    """
    groups = []
    capacity = 0
    separation_cosine = 2 * threshold**2 - 1
    # Safe to collect: the number of distinct widths is bounded by the longest vector's length.
    for width, count in sorted(vectors.groupBy("width").count().collect()):
        max_vectors = max(MAX_PIVOT_VALUES // width, 1)
        sample_size = min(
            math.ceil(4 * math.sqrt(count)) + 1, count, max_pivots, max_vectors
        )
        if sample_size * width > capacity:
            groups.append([])
            capacity = MAX_PIVOT_VALUES
        step = max(count // (32 + 2 * sample_size), 1)
        groups[-1].append({"width": width, "wanted": sample_size, "step": step})
        capacity -= sample_size * width

    for quotas in groups:
        sample = _sample_vectors(vectors, pa.Table.from_pylist(quotas))
        pivots = {}
        for width, indices in _group_rows_by_width(sample):
            _, centroids = _select_separated_points(
                _to_unit_matrix(sample.take(indices)).astype(np.float32),
                separation_cosine,
            )
            pivots[width] = _select_separated_points(centroids, separation_cosine)[0]
        yield pivots


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if they have the same ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``threshold``. The index may miss matches but produces no false
    positives. ``component_id`` is the minimum id in the component, and ``kept`` flags that row.

    A row has no matches if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. A row with a null id has no component and is kept. Vectors
    of different lengths never match. Identical vectors, including duplicate rows, always match and
    are indexed once. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    input_df = embeddings.select("vec_id", "label", col("embedding").alias("vector"))
    # Key identical vectors by two independent hashes, so member rows shuffle without the vector.
    digest = array(*(xxhash64(lit(seed), "label", "vector") for seed in (1, 2)))
    valid_df = input_df.filter(_is_valid_embedding()).withColumn("digest", digest)
    distinct_df = valid_df.groupBy("digest", "label", "vector").agg(
        F.min("vec_id").cast("bigint").alias("node"), F.count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.repartition(
            get_fixed_partition_count(input_df.sparkSession), "digest"
        )
    )

    edges = _find_similarity_edges(distinct_df, threshold, settings)
    match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    roots = find_component_roots(edges)
    components = (
        distinct_df.join(match_counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("component_id"),
        )
    )
    members = materialize(valid_df.select("vec_id", "digest"))
    assigned_df = skew_aware_join(members, components, ["digest"], spread_by="vec_id")
    invalid_df = input_df.filter(~_is_valid_embedding()).selectExpr(
        "vec_id", "0 AS n_links", "vec_id AS component_id"
    )
    result_df = assigned_df.select(*invalid_df.columns).union(invalid_df)
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_valid_embedding() -> Column:
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    has_keys = isnotnull("vec_id") & isnotnull("label")
    return coalesce(
        has_keys & is_finite & exists("vector", lambda value: value != 0), lit(False)
    )


def _select_separated_points(
    points: np.ndarray, separation_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run leader clustering and return the leaders and their clusters' normalized centroids.

    A point becomes a leader if its cosine with every earlier leader is below ``separation_cosine``.
    """
    leaders = np.zeros_like(points)
    sums = np.zeros_like(points)
    count = 0
    for point in points:
        cosines = leaders[:count] @ point
        if count and cosines.max() >= separation_cosine:
            sums[cosines.argmax()] += point
        else:
            leaders[count] = sums[count] = point
            count += 1
    return leaders[:count], _normalize_rows(sums[:count])


def _sample_vectors(vectors: DataFrame, quotas: pa.Table) -> pa.Array:
    """Hash-sample about one in ``step`` vectors per ``width``; keep the first ``wanted`` by hash."""
    node_hash = xxhash64("node")
    with_quotas = vectors.join(
        broadcast(vectors.sparkSession.createDataFrame(quotas)), "width"
    )
    row_number = F.row_number().over(Window.partitionBy("width").orderBy(node_hash))
    ranked = with_quotas.filter(node_hash % col("step") == 0).withColumn(
        "turn", row_number
    )
    sample = (
        ranked.filter(col("turn") <= col("wanted")).select("turn", "vector").toArrow()
    )
    return sample.sort_by("turn")["vector"].combine_chunks()


def _find_similarity_edges(
    distinct_df: DataFrame, threshold: float, settings: PivotSettings
) -> DataFrame:
    """Return spanning edges (``node``, ``other``) with partial match counts (``partners``).

    Summing ``partners`` by node gives that node's total.
    """
    schema = "node bigint, other bigint, partners bigint"
    spark = distinct_df.sparkSession
    vectors = distinct_df.drop("digest").withColumn("width", F.size("vector"))
    signature_dfs = [
        materialize(_with_signatures(vectors, pivots, threshold, settings.signature))
        for pivots in fit_pivots(vectors, threshold, settings.max_pivots)
    ]
    if not signature_dfs:
        return spark.createDataFrame([], schema).limit(0)
    signatures_df = union_tables(signature_dfs)

    def compare_tiles(
        tiles: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        edges = [np.empty((3, 0), np.int64)]
        for start, size in zip(offsets, np.diff(offsets)):
            if size > 1:
                tile = tiles.slice(start, size)
                pairs = _find_candidate_pairs(
                    tile, settings.posted, settings.min_shared
                )
                edges.append(
                    _summarize_tile_edges(
                        tile, *_verify_candidate_pairs(tile, *pairs, threshold)
                    )
                )
        yield pa.record_batch(list(np.hstack(edges)), ["node", "other", "partners"])

    indexed_df = with_posting_lists(
        signatures_df, settings.posted, settings.min_shared, settings.list_rows
    )
    postings = indexed_df.select(
        *signatures_df.columns, explode("lists").alias("name")
    ).select(
        "*",
        xxhash64("name").alias("list"),
        (~col("core")).alias("stored"),
        lit(True).alias("probing"),
    )
    avg_task_rows = (
        signatures_df.count() * settings.posted // get_fixed_partition_count(spark)
    )
    tile_rows = min(settings.tile_rows, max(avg_task_rows, 1))
    tile_edges = map_tiles(
        postings, ["list", "label", "width"], "node", tile_rows, compare_tiles, schema
    )
    return materialize(tile_edges).unionByName(
        materialize(_link_core_members(signatures_df))
    )


def _with_signatures(
    vectors: DataFrame,
    pivots_by_width: Mapping[int, np.ndarray],
    threshold: float,
    signature_length: int,
) -> DataFrame:
    """Filter to the widths in ``pivots_by_width`` and add ``signature`` and the ``core`` flag."""
    get_pivots = cache_per_worker(vectors.sparkSession, lambda: pivots_by_width)
    core_threshold = math.sqrt((1 + threshold) / 2) + _PRECISION_MARGIN

    @arrow_udf("signature array<int>, core boolean")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        results, row_order = [], []
        for width, indices in _group_rows_by_width(batch):
            nearest, max_similarity = _find_nearest_pivots(
                batch.take(indices), get_pivots()[width], signature_length
            )
            signatures = build_list_array(
                nearest.ravel(), nearest.shape[1] * np.arange(len(indices) + 1)
            )
            columns = [signatures, max_similarity > core_threshold]
            results.append(pa.StructArray.from_arrays(columns, ["signature", "core"]))
            row_order.append(indices)
        return pa.concat_arrays(results).take(np.concatenate(row_order).argsort())

    signatures_df = vectors.filter(col("width").isin(list(pivots_by_width))).withColumn(
        "place", compute_signatures("vector")
    )
    return signatures_df.select(*vectors.columns, "place.*")


def _link_core_members(signed: DataFrame) -> DataFrame:
    """Link each core member to the core's minimum node and count all other members as matches."""
    core_keys = ["pivot", "label", "width"]
    members = signed.filter("core").withColumn("pivot", col("signature")[0])
    members = materialize(members.select(*core_keys, "node", "copies"))
    core_stats = members.groupBy(*core_keys).agg(
        F.min("node").alias("other"), F.sum("copies").alias("all")
    )
    match_count = (col("all") - col("copies")).alias("partners")
    return skew_aware_join(members, core_stats, core_keys, spread_by="node").select(
        "node", "other", match_count
    )


def _find_nearest_pivots(
    vectors: pa.Array, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's ``k`` nearest pivots in order, and its cosine with the nearest one."""
    k = min(k, len(pivots))
    nearest = np.empty((len(vectors), k), np.int32)
    max_similarity = np.empty(len(vectors), np.float32)
    batch_size = max(_SIMILARITY_BATCH_SIZE // len(pivots), 1)
    for start in range(0, len(vectors), batch_size):
        unit_vectors = _to_unit_matrix(vectors[start : start + batch_size]).astype(
            np.float32
        )
        neg_similarity = -unit_vectors @ pivots.T
        top_k = np.argpartition(neg_similarity, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(neg_similarity, top_k, axis=1).argsort(axis=1)
        nearest[start : start + batch_size] = np.take_along_axis(top_k, order, axis=1)
        max_similarity[start : start + batch_size] = -neg_similarity.min(axis=1)
    return nearest, max_similarity


def _find_candidate_pairs(
    tile: pa.RecordBatch, lists_per_vector: int, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs in a tile that share enough pivots.

    To avoid duplicates, pairs that also occur in a posting list with a smaller name are skipped.
    """
    signatures = flatten_lists(tile["signature"])[0].reshape(len(tile), -1)
    build_rows, probe_rows = (
        np.flatnonzero(tile[role]) for role in ("stored", "probing")
    )

    def count_shared_pivots(
        pivot_ids: np.ndarray, upper_bound: float, exclude: Sequence[int] = ()
    ) -> np.ndarray:
        unique_ids, local_ids = np.unique(pivot_ids, return_inverse=True)
        has_pivot = np.zeros((len(unique_ids), len(probe_rows)), np.uint8)
        has_pivot[local_ids[probe_rows], np.arange(len(probe_rows))[:, None]] = 1
        has_pivot[
            (unique_ids >= upper_bound) | (unique_ids[:, None] == exclude).any(axis=1)
        ] = 0
        return has_pivot[local_ids[build_rows]].sum(axis=1, dtype=np.uint8)

    list_name = tile["name"][0].as_py()
    nodes = tile["node"].to_numpy()
    in_earlier_list = (
        count_shared_pivots(signatures[:, :lists_per_vector], list_name[0]) > 0
    )
    if len(list_name) > 1:
        in_earlier_list |= (
            count_shared_pivots(signatures, list_name[-1], exclude=list_name) > 0
        )
    has_min_overlap = count_shared_pivots(signatures, math.inf) >= min(
        min_shared, signatures.shape[1]
    )
    # Two stored vectors are paired in both orders, so keep one. Core members only ever probe.
    is_canonical = (nodes[build_rows, None] < nodes[probe_rows]) | np.asarray(
        tile["core"]
    )[probe_rows]
    left, right = np.nonzero(has_min_overlap & is_canonical & ~in_earlier_list)
    return build_rows[left], probe_rows[right]


def _verify_candidate_pairs(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    if not len(left):
        return left, right
    unit_vectors = _to_unit_matrix(tile["vector"])
    unique_left, left_idx = np.unique(left, return_inverse=True)
    unique_right, right_idx = np.unique(right, return_inverse=True)
    is_match = (unit_vectors[unique_left] @ unit_vectors[unique_right].T)[
        left_idx, right_idx
    ] >= threshold
    return left[is_match], right[is_match]


def _summarize_tile_edges(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each matched row's node, minimum reachable node in the tile, and match count."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    match_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    root_idx = np.arange(len(nodes))
    children, roots = compute_spanning_edges(left, right)
    root_idx[children] = roots
    return np.array([nodes, nodes[root_idx], match_counts])[:, match_counts > 0]


def _group_rows_by_width(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    widths = vectors.value_lengths().to_numpy()
    return (
        (width, np.flatnonzero(widths == width)) for width in np.unique(widths).tolist()
    )


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal width to a matrix of L2-normalized rows."""
    return _normalize_rows(
        flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the squares from overflowing.
    for order in (np.inf, 2):
        norms = np.linalg.norm(rows, order, axis=1, keepdims=True)
        rows /= np.where(norms > 0, norms, 1)
    return rows
