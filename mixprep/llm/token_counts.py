"""Token counting with a tokenizer's native library, for budgeting a corpus without storing ids.

An Arrow UDF encodes batches of roughly equal byte size and returns only the token counts. Long
texts are first split into chunks at positions no token can span, so the memory used for token ids
is bounded by the batch size rather than by the longest text.

Many tokenizers treat the start of a text specially, for example by prepending a space. To
compensate, each chunk overlaps the previous one by one character, and that character's standalone
token count is subtracted from the total.
"""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mixprep.llm.batches import (
    flatten_bytes,
    cache_per_worker,
    split_by_size,
    configure_arrow_batch_size,
    sanitize_texts,
)
from mixprep.llm.tokens import get_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Characters to check on each side of a split point for anything a normalizer could merge across it.
_CONTEXT_CHARS = 16
# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


class TokenCounter(Protocol):
    """Minimal tokenizer interface for counting tokens."""

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""

    def can_cut(self, text: str, pos: int) -> bool:
        """Return whether the text before ``pos`` and the remainder tokenize independently."""


class SentencePieceCounter:
    """Token counter for a SentencePiece model.

    No token can span two characters that are not adjacent in any vocabulary piece.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_proto)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        decoded_pieces = (piece.replace(_SPACE_MARK, " ") for piece in pieces)
        self._joined = {
            left + right for piece in decoded_pieces for left, right in pairwise(piece)
        }

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]

    def can_cut(self, text: str, pos: int) -> bool:
        pair = text[pos - 1 : pos + 1].replace(_SPACE_MARK, " ")
        if pair in self._joined or pair[0].isspace():
            return False
        context = _slice_around(text, pos, _CONTEXT_CHARS)
        return self._model.normalize(context).endswith(
            context.replace(" ", _SPACE_MARK)
        )


class HuggingFaceCounter:
    """Token counter for a ``tokenizers`` JSON file. No token spans a pre-tokenizer boundary."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Disable the library's parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.lower() for token in added_tokens]
        self._reach = max(map(len, self._added), default=0) + _CONTEXT_CHARS

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def can_cut(self, text: str, pos: int) -> bool:
        pair = text[pos - 1 : pos + 1]
        is_run_end = pair[0].isalnum() and not pair.isalpha() and not pair.isnumeric()
        if not is_run_end or not self._tokenizer.pre_tokenizer:
            return False
        context = _slice_around(text, pos, self._reach)
        if any(token in context.lower() for token in self._added):
            return False
        left = text[max(pos - self._reach, 0) : pos]
        right = text[pos : pos + self._reach]
        next_chunk_words = self._words(left[-1] + right)
        return next_chunk_words[:1] == self._words(left[-1]) and (
            self._words(context) == self._words(left) + next_chunk_words[1:]
        )

    def _words(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [
            word
            for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def load_token_counter(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TokenCounter]:
    """Return a getter for a per-worker cached counter built from a ``.model`` or ``.json`` file."""
    file = Path(path or get_tokenizer_path(DEFAULT_MODEL))
    counter_classes = {".model": SentencePieceCounter, ".json": HuggingFaceCounter}
    if file.suffix not in counter_classes:
        raise ValueError(
            f"A tokenizer file must end in {' or '.join(counter_classes)}: {file}"
        )
    counter_cls = counter_classes[file.suffix]
    content = file.read_bytes()
    return cache_per_worker(spark, lambda: counter_cls(content))


def with_token_counts(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    batch_bytes: int = 1 << 19,
    chunk_chars: int = 1 << 13,
) -> DataFrame:
    """Add or replace the ``n_bytes`` and ``n_tokens`` columns, computed over the full ``text``.

    Counts match the tokenizer's library without BOS, EOS or padding tokens and without truncation.
    Both columns are 0 for null or empty text, and invalid UTF-8 is encoded as U+FFFD. All rows are
    preserved, including duplicates and rows with nulls, and empty input produces empty output.
    There is no shuffle, and only the ``text`` column is sent to Python.

    Args:
        documents: DataFrame with a ``text`` column.
        tokenizer_path: Tokenizer file. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.
        batch_bytes: Approximate number of text bytes to encode per batch.
        chunk_chars: Target chunk length. Longer texts are split at the first safe position after
            each interval of this many characters. A span with no safe position, such as a single
            repeated letter, is encoded as one chunk.
    """
    if min(batch_bytes, chunk_chars) < 1:
        raise ValueError("Batches and chunks must have a size of at least 1")
    configure_arrow_batch_size(documents.sparkSession)
    get_counter = load_token_counter(documents.sparkSession, tokenizer_path)

    @arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            count_tokens(get_counter(), sanitize_texts(texts), batch_bytes, chunk_chars)
        )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens("text")})


def count_tokens(
    counter: TokenCounter, texts: pa.Array, batch_bytes: int, chunk_chars: int
) -> np.ndarray:
    """Return the token count of each text. ``texts`` must be valid UTF-8 with no nulls."""
    chunks, text_indices, signs = [], [], []
    for text_idx, text in enumerate(texts.to_pylist()):
        for chunk, sign in _iter_signed_chunks(counter, text, chunk_chars):
            chunks.append(chunk)
            text_indices.append(text_idx)
            signs.append(sign)

    counts = np.zeros(len(texts), np.int64)
    chunk_sizes = np.diff(flatten_bytes(pa.array(chunks, pa.string()))[1])
    for start, stop in split_by_size(chunk_sizes, batch_bytes):
        lengths = counter.lengths(chunks[start:stop])
        np.add.at(
            counts, text_indices[start:stop], np.multiply(lengths, signs[start:stop])
        )
    return counts


def _iter_signed_chunks(
    counter: TokenCounter, text: str, chunk_chars: int
) -> Iterator[tuple[str, int]]:
    """Yield (chunk, sign) pairs whose signed token counts sum to the token count of ``text``."""
    start, pos = 0, chunk_chars
    while pos < len(text):
        if counter.can_cut(text, pos):
            yield text[start:pos], 1
            yield text[pos - 1], -1
            start, pos = pos - 1, pos + chunk_chars
        else:
            pos += 1
    yield text[start:], 1


def _slice_around(text: str, pos: int, radius: int) -> str:
    return text[max(pos - radius, 0) : pos + radius]
