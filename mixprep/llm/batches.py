"""Helpers for running NumPy code on a DataFrame's text column in batches of a few megabytes."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Target bytes of text per slice. A longer text is processed whole and is never split.
SLICE_BYTES = 2 << 20

# Size of the Arrow batches that Spark sends to a Python worker. At the 64 MB default, a batch of
# texts uses several hundred megabytes outside the executor's heap.
BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, odd with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

T = TypeVar("T")


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and caches it across tasks.

    ``factory`` is broadcast along with everything it references, which must be bounded in size.
    """
    broadcast_cache = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = cloudpickle.loads(
                broadcast_cache.value["build"]
            )()
        return broadcast_cache.value["built"]

    return get_or_create


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def map_text_batches(
    documents: DataFrame,
    new_columns_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    keep_text: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append columns computed from ``text``, without a shuffle.

    Args:
        documents: A DataFrame with a ``text`` column.
        new_columns_ddl: DDL schema of the new columns. They replace columns of the same name.
        compute: Takes a slice of texts and returns one array per new column. Null texts are passed
            as empty strings, and invalid UTF-8 is replaced with U+FFFD.
        keep_text: Whether to keep the ``text`` column in the result.
        slice_bytes: Approximate bytes of text passed to each ``compute`` call.
    """
    configure_arrow_batch_size(documents.sparkSession)
    column_names = documents.columns
    new_fields = StructType.fromDDL(new_columns_ddl).fields
    dropped_names = {field.name for field in new_fields} | (
        set() if keep_text else {"text"}
    )
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name.lower() not in dropped_names
    ]
    text_index = column_names.index("text")
    renamed_df = documents.toDF(*(f"c{i}" for i in range(len(column_names))))
    schema = StructType(
        [renamed_df.schema[i] for i in passthrough_indices] + new_fields
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, text_index, slice_bytes):
            new_columns = compute(sanitize_texts(batch.column(text_index)))
            yield pa.record_batch(
                [*(batch.column(i) for i in passthrough_indices), *new_columns],
                schema.names,
            )

    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *(column_names[i] for i in passthrough_indices),
        *(field.name for field in new_fields),
    )


def filter_by_annotation(
    documents: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter by ``condition`` on the columns ``annotate`` adds, returning the rows unchanged."""
    column_names = documents.columns
    temp_names = [
        name if name == "text" else f"c{i}" for i, name in enumerate(column_names)
    ]
    return (
        annotate(documents.toDF(*temp_names))
        .filter(condition)
        .select(*temp_names)
        .toDF(*column_names)
    )


def slice_text_batches(
    batches: Iterator[pa.RecordBatch],
    text_col: int | str,
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``slice_bytes`` of data in ``text_col``."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.column(text_col).cast(pa.string()))
            .fill_null(0)
            .to_numpy()
        )
        for start, stop in split_by_size(sizes, slice_bytes):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return balanced ``(start, stop)`` ranges, each totalling at most ``limit`` plus one item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    total = int(cumulative_sizes[-1]) if len(cumulative_sizes) else 0
    split_points = np.linspace(0, total, -(-total // limit) + 1)[1:-1]
    return pairwise(
        np.unique(
            [0, *np.searchsorted(cumulative_sizes, split_points), len(cumulative_sizes)]
        ).tolist()
    )


def sanitize_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    texts = texts.cast(pa.string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return decode_lossy(texts.cast(pa.binary()))
    return texts


def decode_lossy(values: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing invalid sequences with U+FFFD."""
    return pa.array(
        [value.decode(errors="replace") for value in values.to_pylist()], pa.string()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the offsets of each text."""
    utf32_bytes = str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def unicode_categories() -> np.ndarray:
    """Return the Unicode general category, such as ``Lu``, of every code point."""
    return np.array(
        [unicodedata.category(chr(code_point)) for code_point in range(0x110000)], "U2"
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
