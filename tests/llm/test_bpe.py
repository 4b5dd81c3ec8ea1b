"""Test byte-pair encoding against the tokenizers library and a naive reference implementation."""

import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mixprep.llm import tokens
from mixprep.llm.bpe import BpeCodec, bpe_decode, bpe_encode
from mixprep.llm.merge_tree import REMOVED, MergeTable
from mixprep.llm.queries import bpe_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    pack_ids,
    get_physical_plan,
    generate_text,
    create_malformed_documents_df,
)
from tests.support import read_table_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'a1.é€<",
    "\n\n",
    "'s",
    "ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(json.loads(tokens.read_tokenizer()))


def test_bpe_digests_match_tokenizers_library(spark, corpus_dir, tokenizer, plain_ids):
    expected = []
    for document in read_table_rows(corpus_dir, "documents"):
        ids = plain_ids(document["text"])
        payloads = (
            pack_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((document["doc_id"], len(ids), *digests))
    result = bpe_digests(spark, corpus_dir)
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encode_matches_tokenizers_library_and_round_trips(codec, plain_ids, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [plain_ids(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == texts


def test_decode_matches_tokenizers_library(codec, tokenizer):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(9)]
        for _ in range(2000)
    ]
    expected = tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert codec.decode(pa.array(id_lists)).to_pylist() == expected
    assert codec.decode(pa.array([None, [None, 64, -1]])).to_pylist() == ["", "a"]


def test_merge_table_merges_leftmost_lowest_rank_pair_first():
    rng = random.Random(4)
    merges = {
        (rng.randrange(merged_id), rng.randrange(merged_id)): merged_id
        for merged_id in range(2, 40)
    }
    ranked_pairs = rng.sample(list(merges), len(merges))

    def reference_merge(word):
        while candidates := merges.keys() & (pairs := list(zip(word, word[1:]))):
            pos = pairs.index(min(candidates, key=ranked_pairs.index))
            word = [*word[:pos], merges[pairs[pos]], *word[pos + 2 :]]
        return word

    words = [rng.choices(range(3), k=length) for length in [*range(140), 256, 300]]
    offsets = np.cumsum([0, *map(len, words)])
    table = MergeTable([(*pair, merges[pair]) for pair in ranked_pairs])
    merged = np.split(table.merge_words(np.concatenate(words), offsets), offsets[1:-1])
    assert [word[word != REMOVED].tolist() for word in merged] == [
        reference_merge(word) for word in words
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch, codec, plain_ids):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    rng = random.Random(6)
    for text in (generate_text(rng, 300) for _ in range(5)):
        assert codec.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_round_trip_handles_malformed_rows(spark):
    decoded = bpe_decode(bpe_encode(create_malformed_documents_df(spark))).collect()
    assert sorted(row.text for row in decoded) == sorted(
        ["", "no id at all", "bad �� bytes", "another text here", *["same row"] * 2]
    )


def test_non_byte_level_tokenizer_works_in_tokenize_but_raises_in_bpe_encode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = create_documents_df(spark, EDGE_CASE_TEXTS)
    word_tokenizer = Tokenizer.from_file(path)
    assert [
        row.ids for row in sorted(tokens.tokenize(documents, None, path).collect())
    ] == [
        word_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    with pytest.raises(ValueError, match="byte-level"):
        bpe_encode(documents, path)
