"""Merkle manifests: one root hash per dataset and a short inclusion proof for each row.

Rows are the leaves of one tree per group, and the groups' subroots are the leaves of a top tree.
All trees are built together, one level at a time. Within a level, consecutive nodes that share a
parent form a *run*. A node's siblings come from lag and lead columns, masked by its *slot* in the
run and by the run's length, and the row in slot 0 computes the parent's hash.

Each window partition holds a fixed number of runs and the arity is fixed, so a very large group
does not cause skew. Digests are SHA-256 and are always hashed as lower-case hex strings. Between
steps and in proofs they are binary, which halves storage and shuffle size.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from mixprep.llm.ordering import with_running_totals
from mixprep.operators.daily import union_tables
from mixprep.operators.joins import lookup_join
from mixprep.session import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MANIFEST_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof")

_PROOF_SCHEMA = "array<struct<before: binary, after: binary>>"


class _MerkleForest(NamedTuple):
    """A set of fully built Merkle trees.

    Attributes:
        levels: The non-root nodes of each level with their ``siblings``, from the leaves up.
        roots: The root nodes, keyed by tree height.
    """

    levels: list[DataFrame]
    roots: dict[int, DataFrame]


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash ``fields``, serializing each as its UTF-8 byte length, ``:`` and its string value.

    A null is serialized as ``-``, so distinct rows never have the same serialization.
    """
    texts = [
        (col(name) if isinstance(name, str) else name).cast("string") for name in fields
    ]
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def build_merkle_manifest(
    documents: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    group: str = "source",
    arity: int = 3,
    keep: Sequence[str] = (),
    runs_per_window: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each input row.

    Leaves are sorted by id within each group, and subroots by the UTF-8 bytes of their group.
    Until one node remains, every ``arity`` consecutive nodes are hashed into a parent, as is any
    remainder, even a single node. ``proof`` lists the siblings ``before`` and ``after`` each node,
    from the leaf up.

    Null is a valid group. Null groups and null ids sort first. Rows with the same id are ordered
    by leaf digest, and each duplicate row gets its own leaf. Null, empty and very long texts are
    hashed in full like any other field. Other columns are ignored. Empty input gives empty output.

    Args:
        documents: The input rows, which are read once. Their texts are never shuffled.
        fields: The columns hashed into each leaf.
        group: The grouping column. One tree is built per distinct value.
        arity: The maximum number of children per node.
        keep: Extra columns to pass through. Names that clash with manifest columns are skipped.
        runs_per_window: The number of runs per window partition. It does not affect the result.
    """
    if arity < 2:
        raise ValueError("A node needs at least two children")
    extra_cols = [name for name in keep if name.lower() not in MANIFEST_COLUMNS]
    entries = documents.select(
        struct(group).alias("group"),
        struct("doc_id", leaf_digest(fields).alias("leaf"), *extra_cols).alias("entry"),
    )
    leaves = materialize(entries).select(
        "*", "entry.doc_id", unhex("entry.leaf").alias("digest")
    )
    group_forest = _build_forest(leaves, ["doc_id", "digest"], arity, runs_per_window)

    # A tree's id is the position of its first leaf, so tree ids sort in group order.
    subroots = union_tables(group_forest.roots.values()).select(
        lit(0).alias("group"), struct("tree", "digest").alias("entry"), "digest"
    )
    top_forest = _build_forest(materialize(subroots), ["entry"], arity, runs_per_window)

    root_path = struct(
        _to_hex("digest").alias("root"), array().cast(_PROOF_SCHEMA).alias("proof")
    )
    top_paths = _build_proof_paths(
        top_forest, lambda roots: roots.withColumn("path", root_path), arity
    )
    path_with_subroot = (
        col("path").withField("subroot", _to_hex("entry.digest")).alias("path")
    )
    subroot_paths = materialize(top_paths.select("entry.tree", path_with_subroot))
    paths = _build_proof_paths(
        group_forest, lambda roots: roots.join(subroot_paths, "tree"), arity
    )
    return paths.select("entry.*", "path.*").select(*MANIFEST_COLUMNS, *extra_cols)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and its proof. Returns null if the proof is null."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return sha2(
            concat(_to_hex(siblings["before"]), node, _to_hex(siblings["after"])), 256
        )

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    levels = transform(
        proof, lambda level: _to_hex(concat(level["before"], level["after"]))
    )
    return sha2(array_join(levels, ""), 256)


def verify_documents(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = LEAF_FIELDS,
) -> DataFrame:
    """Verify any subset of a dataset against a trusted ``root``, using an untrusted manifest.

    Returns each distinct row's ``doc_id``, ``leaf`` and number of ``copies``. A row is ``verified``
    if the manifest has a valid proof from its leaf to ``root``, so modified rows fail verification.
    """
    grouped_docs = documents.groupBy("doc_id", leaf_digest(fields).alias("leaf"))
    valid_leaves = (
        manifest.filter(compute_root_from_proof("leaf", "proof") == root)
        .select("leaf")
        .distinct()
    )
    return (
        grouped_docs.agg(count("*").alias("copies"))
        .join(valid_leaves.withColumn("proven", lit(True)), "leaf", "left")
        .select("doc_id", "leaf", "copies", isnotnull("proven").alias("verified"))
    )


def _build_forest(
    leaves: DataFrame, order: Sequence[str], arity: int, runs_per_window: int
) -> _MerkleForest:
    """Hash materialized leaves level by level until each ``group`` is reduced to one root.

    Each node has a ``tree`` id, the ``width`` of its level, and its ``index`` within that level.
    """
    sorted_leaves, _ = with_running_totals(
        leaves, ["group", *order], {"position": lit(1)}
    )
    sorted_leaves = materialize(sorted_leaves)
    tree_aggs = F.min("position").alias("tree"), count("*").alias("width")
    trees = materialize(sorted_leaves.groupBy("group").agg(*tree_aggs))
    index = (col("position") - col("tree")).alias("index")
    leaves_with_tree = lookup_join(
        sorted_leaves, trees, ["group"], spread_by="position"
    )
    nodes = leaves_with_tree.select("tree", index, "width", "digest", "entry")

    forest = _MerkleForest([], {})
    is_root = col("width") == 1
    heights = _get_tree_heights(trees, arity)
    for height in range(max(heights)):
        level = materialize(_with_siblings(nodes, arity, runs_per_window))
        if height in heights:
            forest.roots[height] = level.filter(is_root)
        forest.levels.append(level.filter(~is_root))
        nodes = _build_parent_level(forest.levels[-1], arity)
    forest.roots[max(heights)] = nodes
    return forest


def _get_tree_heights(trees: DataFrame, arity: int) -> set[int]:
    """Return the distinct tree heights, measured in levels above the leaves."""
    full_widths = [arity**height for height in range(63) if arity**height < 2**63]
    height = size(
        F.filter(lit(full_widths), lambda full_width: full_width < col("width"))
    )
    return set(trees.agg(collect_set(height)).first()[0]) or {0}


def _with_siblings(nodes: DataFrame, arity: int, runs_per_window: int) -> DataFrame:
    """Add ``siblings``: the concatenated digests ``before`` and ``after`` each node in its run."""
    window = Window.partitionBy(
        "tree", _int_div("index", arity * runs_per_window)
    ).orderBy("index")
    slot = col("index") % arity
    run_length = least(col("width") - (col("index") - slot), lit(arity))

    def sibling_or_empty(neighbour: Column, in_run: Column) -> Column:
        return when(in_run, neighbour.over(window)).otherwise(lit(b""))

    offsets = range(1, arity)
    before = (
        sibling_or_empty(lag("digest", offset), slot - offset >= 0)
        for offset in reversed(offsets)
    )
    after = (
        sibling_or_empty(lead("digest", offset), slot + offset < run_length)
        for offset in offsets
    )
    siblings = struct(concat(*before).alias("before"), concat(*after).alias("after"))
    return nodes.withColumn("siblings", siblings)


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    children = _to_hex(concat("digest", "siblings.after"))
    return level.filter(col("index") % arity == 0).select(
        "tree",
        _int_div("index", arity).alias("index"),
        _int_div(f"(width + {arity - 1})", arity).alias("width"),
        unhex(sha2(children, 256)).alias("digest"),
    )


def _build_proof_paths(
    forest: _MerkleForest, with_path: Callable[[DataFrame], DataFrame], arity: int
) -> DataFrame:
    """Propagate each root's ``path`` down to its leaves, extending the proof at every level."""
    nodes = with_path(forest.roots[len(forest.levels)])
    for height, level in reversed(list(enumerate(forest.levels))):
        parents = nodes.select("tree", col("index").alias("run"), "path")
        children = level.withColumn("run", _int_div("index", arity)).join(
            parents, ["tree", "run"]
        )
        extended_path = col("path").withField(
            "proof", concat(array("siblings"), "path.proof")
        )
        nodes = children.withColumn("path", extended_path)
        if height in forest.roots:
            nodes = union_tables([nodes, with_path(forest.roots[height])])
    return nodes


def _int_div(dividend: str, divisor: int) -> Column:
    return expr(f"{dividend} DIV {divisor}")


def _to_hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))
