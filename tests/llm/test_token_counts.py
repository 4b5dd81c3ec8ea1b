"""Tests that token counts match each tokenizer library's encoding of the unchunked text."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mixprep.llm.queries import read_corpus, token_counts
from mixprep.llm.token_counts import (
    DEFAULT_MODEL,
    SentencePieceCounter,
    HuggingFaceCounter,
    count_tokens,
    with_token_counts,
)
from mixprep.llm.tokens import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    create_malformed_documents_df,
    write_corpus,
)
from tests.support import read_table_rows

TOKENIZER_FILES = (DEFAULT_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json")

FRAGMENTS = [
    *(
        "the",
        "The",
        "ing",
        "don",
        "'t",
        "'ll",
        "'",
        "s",
        "12",
        "7",
        ".",
        ");",
        "-",
        "_",
        "é",
        "ß",
    ),
    *(" ", " ", "  ", "\n", "\r", "\t", "\xa0", "▁", "́", "　", "\x00", "ﬁ", "Σ", "İ"),
    *(
        "漢字",
        "。",
        "😀",
        "жу",
        "<s>",
        "</s>",
        "<0x0A>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
    ),
]


@cache
def whole_count(name):
    """Return a reference function that counts the tokens in a text without chunking it."""
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@cache
def counter_of(name):
    counter_cls = (
        SentencePieceCounter if name.endswith(".model") else HuggingFaceCounter
    )
    return counter_cls(Path(get_tokenizer_path(name)).read_bytes())


class RecordingCounter:
    """Token counter wrapper that records the size of each batch in bytes."""

    def __init__(self, counter):
        self.can_cut = counter.can_cut
        self._lengths = counter.lengths
        self.batches = []

    def lengths(self, texts):
        self.batches.append(len("".join(texts).encode()))
        return self._lengths(texts)


def test_token_counts_match_unchunked_reference(spark, corpus_dir):
    expected = []
    for row in read_table_rows(corpus_dir, "documents"):
        n_tokens = whole_count(DEFAULT_MODEL)(row["text"])
        expected.append(
            (
                row["doc_id"],
                len((row["text"] or "").encode()),
                n_tokens,
                n_tokens > 4096,
            )
        )
    counts_df = token_counts(spark, corpus_dir)
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("n_tokens(") == 1
    )


def test_text_at_exact_context_length_is_not_over_limit(spark, tmp_path):
    rows = [{"doc_id": n, "text": " ".join(["a"] * n)} for n in (4096, 4097)]
    counts_df = token_counts(spark, write_corpus(tmp_path, documents=rows))
    assert dict(counts_df.select("n_tokens", "over_limit").collect()) == {
        4096: False,
        4097: True,
    }


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30),
    st.integers(1, 6),
)
def test_chunking_at_safe_boundaries_preserves_token_count(
    name, fragments, chunk_chars
):
    text = "".join(fragments)
    (count,) = count_tokens(counter_of(name), pa.array([text]), 16, chunk_chars)
    assert count == whole_count(name)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_batches_are_balanced_for_skewed_text_lengths(name):
    rng = random.Random(2)
    unspaced_text = "".join(rng.choices("漢字だけの文章です。", k=40_000))
    texts = [
        generate_text(rng, 30_000),
        *(generate_text(rng, 9) for _ in range(500)),
        "",
        unspaced_text,
    ]
    texts.append(" ".join(map(str, range(20_000))))
    counter = RecordingCounter(counter_of(name))
    counts = count_tokens(counter, pa.array(texts), batch_bytes=20_000, chunk_chars=500)
    assert counts.tolist() == list(map(whole_count(name), texts))
    assert 16_000 < min(counter.batches) and max(counter.batches) < 22_000


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_edge_case_and_long_texts_with_each_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(3), 20_000, "cc") * 10]
    counts_df = with_token_counts(
        create_documents_df(spark, texts), get_tokenizer_path(name), chunk_chars=700
    )
    actual = dict(counts_df.select("doc_id", "n_tokens").collect())
    assert actual == dict(enumerate(map(whole_count(name), texts)))


def test_preserves_rows_with_null_ids_duplicates_and_invalid_utf8(spark):
    counts_df = with_token_counts(create_malformed_documents_df(spark)).select(
        "n_bytes", "n_tokens"
    )
    texts_by_size = {
        12: "no id at all",
        0: None,
        8: "same row",
        17: "another text here",
    }
    expected = [*texts_by_size.items(), (8, "same row"), (12, "bad �� bytes")]
    reference_count = whole_count(DEFAULT_MODEL)
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        (n, reference_count(t)) for n, t in expected
    )


def test_overwrites_existing_count_columns_and_preserves_others(spark, odd_corpus_dir):
    documents_df = read_corpus(spark, odd_corpus_dir)
    expected_dtypes = dict(documents_df.dtypes) | {
        "n_bytes": "bigint",
        "n_tokens": "bigint",
    }
    assert with_token_counts(documents_df).dtypes == list(expected_dtypes.items())


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        with_token_counts(create_documents_df(spark, ["a"]), "ranks.tiktoken")
