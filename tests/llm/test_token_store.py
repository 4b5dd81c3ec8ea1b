"""Tests for the ORC token store: lossless round trips and a read-efficient file layout."""

import random
import zlib

import pytest
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id

from mixprep.llm.queries import stored_tokens
from mixprep.llm.token_store import OrcLayout, read_token_store, write_token_store
from tests.llm.corpora import (
    create_documents_df,
    pack_ids,
    generate_text,
    create_malformed_documents_df,
)
from tests.support import session_settings, read_table_rows


def test_stores_token_ids_of_every_document_in_order(spark, corpus_dir, plain_ids):
    expected, offset = [], 0
    for document in sorted(
        read_table_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = [*plain_ids(document["text"]), 2]
        expected.append(
            (
                document["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(pack_ids(token_ids)),
            )
        )
        offset += len(token_ids)
    assert sorted(map(tuple, stored_tokens(spark, corpus_dir).collect())) == expected


def test_null_ids_sort_first_and_duplicate_rows_are_adjacent(
    spark, tmp_path, plain_ids
):
    write_token_store(create_malformed_documents_df(spark), str(tmp_path), end_id=9)
    rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    texts = [
        None,
        "no id at all",
        "bad �� bytes",
        "another text here",
        *["same row"] * 2,
    ]
    assert [row.doc_id for row in rows] == [None, None, 3, 7, 7, 7]
    assert [row.ids for row in rows] == [[*plain_ids(text), 9] for text in texts]


def test_skewed_id_is_split_across_files_without_changing_order(spark, tmp_path):
    rng = random.Random(1)
    prefix = generate_text(rng, 20)
    texts = [
        rng.choice([None, prefix, f"{prefix} {generate_text(rng, 3)}"])
        for _ in range(1200)
    ]
    documents_df = create_documents_df(
        spark, texts, [600 if n % 2 else n for n in range(1200)]
    )
    stores = []
    for partitions in ("1", "12"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            write_token_store(documents_df, f"{tmp_path}/{partitions}", end_id=2)
        stores.append(
            sorted(read_token_store(spark, f"{tmp_path}/{partitions}").collect())
        )
    assert stores[0] == stores[1] and len(stores[0]) == 1200
    assert (
        max(orc.ORCFile(file).nrows for file in tmp_path.glob("12/tokens/*.orc")) < 200
    )


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Write a token store as a single multi-stripe ORC file with only even document ids."""
    rng = random.Random(2)
    path = tmp_path_factory.mktemp("store")
    documents_df = create_documents_df(
        spark, [generate_text(rng, 40) for _ in range(8000)], range(0, 16000, 2)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            documents_df, str(path), 2, layout=OrcLayout(stripe_bytes=64 << 10)
        )
    return path


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stripes_are_read_by_different_tasks(spark, large_store):
    (orc_file,) = map(orc.ORCFile, large_store.glob("tokens/*.orc"))
    assert (
        orc_file.nstripes >= 4
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )
    assert orc_file.read(["doc_id"])["doc_id"].to_pylist() == list(range(0, 16000, 2))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        tokens_df = read_token_store(spark, str(large_store))
        partition_counts = tokens_df.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) >= 4
        and sum(count for _, count in partition_counts) == 8000
    )


def test_lookup_scans_one_row_group_and_bloom_filter_skips_missing_id(
    spark, large_store
):
    lookup_df = read_token_store(spark, str(large_store), [5000])
    assert (
        0 < count_scanned_rows(lookup_df) <= 1000 and lookup_df.first().doc_id == 5000
    )
    assert count_scanned_rows(read_token_store(spark, str(large_store), [5001])) == 0
