"""Tokenization with the ``tokenizers`` library, using a per-worker cache of encoded words.

Byte-level BPE never merges across pre-tokenizer boundaries, or across two bytes that are not
adjacent in any token. Texts are split wherever their bytes guarantee one of these conditions, and
the token ids of the resulting words are cached.
"""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from mixprep.llm.batches import (
    HASH_MULTIPLIER,
    build_binary_array,
    flatten_bytes,
    build_list_array,
    flatten_lists,
    map_text_batches,
    cache_per_worker,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each distinct word is looked up once per slice, so use larger slices than usual.
ENCODE_SLICE_BYTES = 5 << 20

# Each worker caches about two million words before its cache is cleared.
_REMEMBERED_BYTES = 32 << 20
_SLOT_BITS = 23
_NEW_WORD_BATCH_SIZE = 16_384

_CUT_BEFORE, _CUT_BETWEEN, _DOUBTFUL = 1, 2, 3

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BPE_VARIANTS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON file. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or get_tokenizer_path(DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def is_plain_byte_level(config: dict) -> bool:
    """Check that a tokenizer uses only literal added tokens, ByteLevel pre-tokenization and BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not any(map(config["model"].get, _BPE_VARIANTS))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    remapped = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | remapped


class CachingWordEncoder:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    Tokenizers that fail ``is_plain_byte_level`` have no known safe split points, so their texts are
    encoded unsplit.
    """

    def __init__(
        self, config: dict, encode_words: Callable[[pa.Array], pa.Array]
    ) -> None:
        self._encode_words = encode_words
        self._cuts = _build_safe_split_table(config).ravel()
        self._forget()

    def __call__(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return one list of token ids per text, with ``end_id`` appended if given."""
        data, text_offsets = flatten_bytes(texts)
        split_types = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        # Ignore byte pairs that span two texts.
        split_types[is_boundary[1:-1]] = 0
        # Also ignore the continuation bytes of characters that may be whitespace.
        ambiguous_idx = np.flatnonzero(split_types == _DOUBTFUL)
        split_types.put([ambiguous_idx + 1, ambiguous_idx + 2], 0, mode="clip")
        is_boundary[:-2] |= split_types == _CUT_BEFORE
        is_boundary[1:-1] |= split_types == _CUT_BETWEEN
        word_offsets = np.flatnonzero(is_boundary)

        ids, id_offsets = flatten_lists(
            self._look_up(build_binary_array(data, word_offsets))
        )
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        if end_id is None:
            return build_list_array(ids, offsets)
        return build_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        slots = _hash_to_cache_slots(dict_encoded.dictionary)
        # A slot points to the last word that hashed to it, so compare words to rule out collisions.
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), distinct_words))
        entries[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        new_ids = (
            self._encode_words(
                new_words[start : start + _NEW_WORD_BATCH_SIZE].cast(pa.string())
            )
            for start in range(0, len(misses), _NEW_WORD_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        self._entries[slots[misses]] = entries[misses]
        return self._ids.take(entries).take(dict_encoded.indices)

    def _forget(self) -> None:
        """Reset the cache to hold only the empty word, with every slot pointing to it."""
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._ids = pa.array([b""]), pa.array([[]], pa.list_(pa.int32()))


def load_library_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], CachingWordEncoder]:
    """Return a getter for a per-worker encoder with no special tokens, truncation or padding."""
    tokenizer_json = read_tokenizer(path)

    def build_encoder() -> CachingWordEncoder:
        # Disable the library's parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_words(words: pa.Array) -> pa.Array:
            texts = words.to_numpy(zero_copy_only=False).tolist()
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        return CachingWordEncoder(json.loads(tokenizer_json), encode_words)

    return cache_per_worker(spark, build_encoder)


def tokenize(
    documents: DataFrame, end_id: int | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, appending ``end_id`` if given.

    Texts are never truncated, and null is treated as empty.
    """
    get_encoder = load_library_encoder(documents.sparkSession, tokenizer_path)
    return map_text_batches(
        documents,
        "ids array<int>",
        lambda texts: [get_encoder()(texts, end_id)],
        keep_text=False,
        slice_bytes=ENCODE_SLICE_BYTES,
    )


def little_endian(lists: pa.Array) -> pa.Array:
    """Serialize each list of ids as little-endian uint32 values. Null is treated as empty."""
    values, offsets = flatten_lists(lists)
    return build_binary_array(values.astype("<i4", copy=False), 4 * offsets)


def ids_to_bytes(ids: Column | str) -> Column:
    """Apply ``little_endian`` to a column as an Arrow UDF."""
    return arrow_udf(little_endian, "binary")(ids)


def _hash_to_cache_slots(words: pa.Array) -> np.ndarray:
    """Hash each word to a cache slot using its length and first, middle and last eight bytes."""
    data, offsets = flatten_bytes(words)
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.diff(offsets)
    last_window_offsets = np.maximum(lengths - 8, 0)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for window_offset in (0, last_window_offsets // 2, last_window_offsets):
        hashes ^= byte_windows[offsets[:-1] + window_offset] << excess_bits
        hashes = (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a byte-pair lookup table of where text can be split without changing its token ids."""
    split_table = np.zeros((256, 256), np.uint8)
    if not is_plain_byte_level(config):
        return split_table
    non_space_bytes = [
        byte for byte in range(0x21, 0x100) if byte not in _SPACE_LEAD_BYTES
    ]
    letters = list(string.ascii_letters.encode())
    # A non-ASCII character can only merge with the next one if some token contains that byte pair.
    split_table[
        0x80:0xC0, letters + [byte for byte in non_space_bytes if byte >= 0xC0]
    ] = _CUT_BETWEEN
    char_to_byte = byte_alphabet()
    vocab_bytes = np.array(
        [char_to_byte.get(char, 0) for char in " ".join(config["model"]["vocab"])]
    )
    split_table[vocab_bytes[:-1], vocab_bytes[1:]] = 0
    # The last whitespace character before non-whitespace starts a new word.
    split_table[np.ix_(list(string.whitespace.encode()), non_space_bytes)] = _CUT_BEFORE
    # A run of letters ends at a digit or a punctuation mark.
    digits_and_punctuation = list((string.digits + string.punctuation).encode())
    split_table[np.ix_(letters, digits_and_punctuation)] = _CUT_BETWEEN
    # Never split in or next to an added token. Whitespace before one is tokenized as end of text.
    for token in config["added_tokens"]:
        token_bytes = list(token["content"].encode())
        split_table[token_bytes[:-1], token_bytes[1:]] = split_table[
            :, token_bytes[0]
        ] = split_table[token_bytes[-1], :] = 0
    split_table[_SPACE_LEAD_BYTES] = _DOUBTFUL
    return split_table
