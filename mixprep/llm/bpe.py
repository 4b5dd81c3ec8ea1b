"""Byte-level BPE encoding and decoding of whole documents, without a shuffle.

The output matches the ``tokenizers`` library with special tokens, truncation and padding disabled.
That library is used only for pre-tokenization; ``merge_tree`` applies the merges.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from mixprep.llm.batches import (
    build_binary_array,
    flatten_bytes,
    decode_lossy,
    build_list_array,
    flatten_lists,
    map_text_batches,
    lengths_to_offsets,
    cache_per_worker,
    split_by_size,
)
from mixprep.llm.merge_tree import REMOVED, MergeTable
from mixprep.llm.tokens import (
    ENCODE_SLICE_BYTES,
    CachingWordEncoder,
    byte_alphabet,
    is_plain_byte_level,
    little_endian,
    read_tokenizer,
)

_ID_BATCH_SIZE = 1 << 20


class BpeCodec:
    """Encodes and decodes Arrow arrays using the vocabulary from a tokenizer file."""

    def __init__(self, config: dict) -> None:
        vocabulary = config["model"]["vocab"]
        char_to_byte = byte_alphabet()
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )

        self._merges = MergeTable(
            [[vocabulary[t] for t in (a, b, a + b)] for a, b in merge_pairs]
        )
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str

        token_to_id = vocabulary | self._added
        # Reserve an extra entry at the end so that unknown ids decode to empty bytes.
        token_bytes = [b""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            is_added = token in self._added
            token_bytes[token_id] = (
                token.encode() if is_added else bytes(map(char_to_byte.get, token))
            )
        self._spellings = pa.array(token_bytes)
        self.encode = CachingWordEncoder(config, self._encode_afresh)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into a string."""
        ids, offsets = flatten_lists(id_lists)
        unknown_id = len(self._spellings) - 1
        texts = [pa.array([], pa.string())]
        for start, stop in split_by_size(np.diff(offsets), _ID_BATCH_SIZE):
            batch_ids = ids[offsets[start] : offsets[stop]]
            lookup_ids = np.where(
                (batch_ids >= 0) & (batch_ids < unknown_id), batch_ids, unknown_id
            ).astype(np.int32)
            data, token_offsets = flatten_bytes(self._spellings.take(lookup_ids))
            text_offsets = token_offsets[offsets[start : stop + 1] - offsets[start]]
            texts.append(decode_lossy(build_binary_array(data, text_offsets)))
        return pa.concat_arrays(texts)

    def _encode_afresh(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        word_lengths, added_token_ids = [], {}
        for text in texts.to_numpy(zero_copy_only=False):
            for segment in self._split_at_added(text):
                if segment in self._added:
                    added_token_ids[len(word_lengths)] = self._added[segment]
                    word_lengths.append(len(segment.encode()))
                else:
                    word_lengths += [
                        len(word) for word, _ in self._split_words(segment)
                    ]

        symbols = self._byte_ids[data]
        word_offsets = lengths_to_offsets(np.array(word_lengths, np.int64))
        for word_index, token_id in added_token_ids.items():
            symbols[word_offsets[word_index] : word_offsets[word_index + 1]] = REMOVED
            symbols[word_offsets[word_index]] = token_id
        merged = self._merges.merge_words(symbols, word_offsets)
        keep_mask = merged != REMOVED
        return build_list_array(
            merged[keep_mask].astype(np.int32),
            lengths_to_offsets(keep_mask)[text_offsets],
        )


def bpe_encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace ``text`` with its untruncated token ``ids``, keeping duplicates and other columns.

    A null or empty text yields an empty list, and empty input produces empty output. An added token
    that appears literally in a text is encoded as its id. Encoding a word of n bytes takes
    O(n log n) time, even for very long words.
    """
    get_codec = _load_codec(documents.sparkSession, tokenizer_path)
    return map_text_batches(
        documents,
        "ids array<int>",
        lambda texts: [get_codec().encode(texts)],
        keep_text=False,
        slice_bytes=ENCODE_SLICE_BYTES,
    )


def bpe_decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``text`` column.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    get_codec = _load_codec(encoded_df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return encoded_df.withColumn("text", decode("ids"))


def bpe_round_trip(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Replace ``text`` with its ``ids`` as little-endian bytes and the ``decoded`` text.

    Gives the results of ``bpe_encode`` followed by ``bpe_decode`` with half as many Python workers.
    """
    get_codec = _load_codec(documents.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [little_endian(ids), get_codec().decode(ids)]

    new_columns_ddl = "ids binary, decoded string"
    return map_text_batches(
        documents, new_columns_ddl, encode_and_decode, False, ENCODE_SLICE_BYTES
    )


def _load_codec(
    spark: SparkSession, tokenizer_path: str | None
) -> Callable[[], BpeCodec]:
    tokenizer_json = read_tokenizer(tokenizer_path)
    if not is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    return cache_per_worker(spark, lambda: BpeCodec(json.loads(tokenizer_json)))
