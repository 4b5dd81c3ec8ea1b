"""Test the Merkle manifest against reference trees built one node at a time."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from mixprep.llm import merkle
from mixprep.llm.merkle import (
    LEAF_FIELDS,
    compute_root_from_proof,
    build_merkle_manifest,
    verify_documents,
)
from mixprep.llm.queries import document_manifest
from mixprep.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tests.llm.corpora import get_physical_plan
from tests.support import rows_of, session_settings, read_table_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    values = (row[name] for name in LEAF_FIELDS)
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(nodes, arity):
    """Return the root and each leaf's proof, which lists the left and right siblings per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, position in zip(proofs, positions):
            group, slot = groups[position // arity], position % arity
            proof.append(("".join(group[:slot]), "".join(group[slot + 1 :])))
        nodes, positions = [sha256(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Return the expected manifest as ``(doc_id, leaf, subroot, root, proof)`` tuples."""
    if not rows:
        return []
    sources = sorted(
        {r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    trees = []
    for source in sources:
        leaves = [
            (row["doc_id"], plain_leaf(row)) for row in rows if row["source"] == source
        ]
        leaves.sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        trees.append(
            (leaves, *reference_merkle_tree([leaf for _, leaf in leaves], arity))
        )
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in trees], arity
    )
    return [
        (*leaf, subroot, root, (*proof, *subroot_proof))
        for (leaves, subroot, proofs), subroot_proof in zip(trees, subroot_proofs)
        for leaf, proof in zip(leaves, proofs)
    ]


def assert_manifest(manifest_df, rows, arity=3):
    actual = [
        (
            *row[:4],
            tuple((level.before.hex(), level.after.hex()) for level in row.proof),
        )
        for row in manifest_df.collect()
    ]
    assert Counter(actual) == Counter(reference_manifest(rows, arity))


def create_sources_df(spark, *sizes):
    rows = [
        (7 * n, f"s{i}", "aa", 1, "x")
        for i, size in enumerate(sizes)
        for n in range(size)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_manifest_matches_reference_trees(spark, corpus_dir):
    manifest_df = document_manifest(spark, corpus_dir)
    assert manifest_df.columns == ["doc_id", "leaf", "subroot", "root", "proof"]
    assert_manifest(manifest_df, read_table_rows(corpus_dir, "documents"))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(manifest_df)
    )


def test_four_leaf_tree_matches_hand_computed_hashes(spark):
    rows = [(n, "é", None, 2, "") for n in (10, 9, -1, 11)]
    a, b, c, d = (sha256(f"{len(n)}:{n}2:é-1:20:") for n in ("-1", "9", "10", "11"))
    root = sha256(sha256(a, b, c), sha256(d))
    manifest_df = build_merkle_manifest(spark.createDataFrame(rows, SCHEMA))
    result_df = manifest_df.withColumn("proof", merkle.proof_digest("proof"))
    proofs = [
        (b, c, sha256(d)),
        (a, c, sha256(d)),
        (a, b, sha256(d)),
        (sha256(a, b, c),),
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        (doc_id, leaf, root, root, sha256(*proof))
        for doc_id, leaf, proof in zip((-1, 9, 10, 11), (a, b, c, d), proofs)
    ]


@pytest.mark.parametrize(
    ("arity", "sizes"),
    [(3, [1]), (3, [1, 1]), (3, [27, 28, 1, 3]), (2, [5, 2, 8]), (5, [26, 4])],
)
def test_builds_trees_of_any_shape_across_windows(spark, arity, sizes):
    documents_df = create_sources_df(spark, *sizes)
    manifest_df = build_merkle_manifest(documents_df, arity=arity, runs_per_window=2)
    assert_manifest(manifest_df, rows_of(documents_df), arity)
    assert manifest_df.filter(
        compute_root_from_proof("leaf", "proof") == col("root")
    ).count() == sum(sizes)


def test_handles_null_ids_and_duplicate_rows_and_sorts_sources_bytewise(spark):
    sources = [None, "", "Z", "a", "～", "\U0001f600"]
    rows = [(None, source, None, None, None) for source in sources]
    rows += [(7, "a", "aa", 4, "same")] * 5 + [
        (7, "a", "aa", 5, "other"),
        (None, "a", "", 0, ""),
    ]
    documents_df = spark.createDataFrame(rows, SCHEMA)
    assert_manifest(build_merkle_manifest(documents_df), rows_of(documents_df))


def test_distributes_skewed_source_across_partitions_without_broadcast(
    spark, monkeypatch
):
    documents_df = create_sources_df(spark, 700, 5, 5)
    max_partition_sizes = []
    original_materialize = merkle.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        partition_sizes_df = materialized_df.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(partition_sizes_df.agg(F.max("count")).first()[0])
        return materialized_df

    monkeypatch.setattr(merkle, "materialize", materialize_spy)
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        ROWS_PER_SALT_SETTING: "20",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        manifest_df = build_merkle_manifest(documents_df, arity=9, runs_per_window=1)
        assert_manifest(manifest_df, rows_of(documents_df), arity=9)
    assert max(max_partition_sizes) < 240


def test_verifies_only_unmodified_rows_with_valid_proofs(spark):
    documents_df = create_sources_df(spark, 5)
    manifest_df = build_merkle_manifest(
        documents_df.withColumn("note", lit("kept")), keep=["note", "leaf"]
    )
    manifest_df = spark.createDataFrame(manifest_df.collect(), manifest_df.schema)
    root, note = manifest_df.select("root", "note").first()

    tampered_df = documents_df.filter("doc_id = 0").withColumn(
        "lang", lit(None).cast("string")
    )
    (tampered_leaf,) = map(plain_leaf, rows_of(tampered_df))
    forged_df = manifest_df.filter("doc_id = 0").withColumn("leaf", lit(tampered_leaf))
    input_df = tampered_df.union(documents_df.filter("doc_id > 14")).union(
        documents_df.filter("doc_id = 28")
    )
    result_df = verify_documents(input_df, manifest_df.union(forged_df), root).drop(
        "leaf"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, False),
        (21, 1, True),
        (28, 2, True),
    ]
    assert note == "kept"
