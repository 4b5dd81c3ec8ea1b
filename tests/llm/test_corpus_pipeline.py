"""Test the corpus pipeline's filtering, deduplication and sequence packing."""

import random
import zlib
from itertools import groupby

import pytest
from pyspark.sql.functions import explode, lit

import corpus_pipeline
from mixprep.llm.queries import read_corpus
from tests.llm.corpora import (
    SYLLABLES,
    pack_ids,
    generate_text,
    create_malformed_documents_df,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of, read_table_rows


def run_pipeline_stages(spark, documents, folder):
    """Run each stage on the previous stage's output and yield each result."""
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents, str(folder)).write.parquet(f"{folder}/{name}")
        yield (documents := spark.read.parquet(f"{folder}/{name}"))


def unpack_sequences(sequences):
    """Validate packed sequences against their spans and return each document's token IDs as bytes."""
    chunks = []
    for row in sequences:
        assert len(row["ids"]) == 4 * row["n_tokens"] <= 4 * 2048
        assert row["doc_ids"] == [span["doc_id"] for span in row["spans"]]
        for span in row["spans"]:
            ids = row["ids"][4 * span["offset"] :][: 4 * span["length"]]
            assert zlib.crc32(ids) == span["ids_crc32"]
            chunks.append((span["doc_id"], span["start"], ids))
    chunks_by_doc = groupby(sorted(chunks), key=lambda chunk: chunk[0])
    return {
        doc_id: b"".join(chunk[2] for chunk in doc_chunks)
        for doc_id, doc_chunks in chunks_by_doc
    }


def test_stages_drop_unknown_language_low_quality_and_duplicate_documents(
    spark, tmp_path, plain_ids
):
    rng = random.Random(1)
    clean = [
        (generate_text(rng, rng.randint(40, 900), lang), lang)
        for lang in ["aa", "bb"] * 100
    ]
    # The low-quality documents and near-duplicates are synthetic test data.
    unknown_language = [
        (None, None),
        ("12 34", None),
        (generate_text(rng, 60, "cc"), None),
    ]
    low_quality = [
        ("### ".join(generate_text(rng, 80).split()), "aa") for _ in range(10)
    ]
    low_quality += [(f"{word} " * 90, "aa") for word in SYLLABLES["aa"]]
    longest_text, lang = max(clean, key=lambda pair: len(pair[0]))
    duplicates = [clean[0]] * 3 + [
        (f"{longest_text} kalo", lang),
        (clean[2][0].replace(" ", "\n"), "aa"),
    ]
    by_source = {
        "clean": clean,
        "foreign": unknown_language,
        "junk": low_quality,
        "copy": duplicates,
    }
    rows = [
        dict(text=text, lang=lang, source=source)
        for source in by_source
        for text, lang in by_source[source]
    ]
    data_dir = write_corpus(
        tmp_path, documents=[row | {"doc_id": i} for i, row in enumerate(rows)]
    )
    documents = read_table_rows(data_dir, "documents")

    stage_outputs = run_pipeline_stages(spark, read_corpus(spark, data_dir), tmp_path)
    language_filtered, quality_filtered, deduplicated, sequences = map(
        rows_of, stage_outputs
    )

    def filter_by_source(records, *sources):
        return [row for row in records if row["source"] in sources]

    assert filter_by_source(language_filtered, "junk") and not filter_by_source(
        language_filtered, "foreign"
    )
    assert_same_rows(quality_filtered, filter_by_source(documents, "clean", "copy"))
    assert_same_rows(deduplicated, filter_by_source(documents, "clean"))
    expected = {
        doc_id: pack_ids([*plain_ids(text), 0])
        for doc_id, (text, _) in enumerate(clean)
    }
    assert unpack_sequences(sequences) == expected


def test_output_sequences_contain_each_retained_text_once(spark, corpus_dir, plain_ids):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    actual = unpack_sequences(rows_of(corpus_pipeline.run(spark, corpus_dir)))
    assert actual == {
        doc_id: pack_ids([*plain_ids(texts[doc_id]), 0]) for doc_id in actual
    }
    assert len(set(actual.values())) == len(actual) >= 0.7 * len(set(texts.values()))


def test_all_stages_handle_null_ids_and_duplicate_rows(spark, tmp_path):
    *filtered_dfs, sequences = run_pipeline_stages(
        spark, create_malformed_documents_df(spark), tmp_path
    )
    spans = sequences.select(explode("spans"))
    assert [df.count() for df in (*filtered_dfs, spans)] == [5, 5, 4, 4]


def test_language_filter_warns_and_keeps_documents_when_corpus_is_unlabelled(
    spark, tmp_path
):
    unlabelled_df = create_malformed_documents_df(spark).withColumn(
        "lang", lit(None).cast("string")
    )
    with pytest.warns(corpus_pipeline.NoLanguageLabelsWarning):
        assert (
            corpus_pipeline.keep_known_languages(
                spark, unlabelled_df, str(tmp_path)
            ).count()
            == 5
        )
