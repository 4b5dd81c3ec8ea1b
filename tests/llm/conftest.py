"""Fixtures for the corpus operators: small sample, edge-case and empty corpora."""

import pytest
from tokenizers import Tokenizer

from mixprep.llm.tokens import read_tokenizer
from tests.llm.corpora import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session", params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Reference encoder that returns a full text's token IDs using the tokenizers library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
