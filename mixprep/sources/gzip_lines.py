"""Read lines from gzip files, reporting a corrupt file as a row instead of failing the job.

Spark's built-in reader either fails on a corrupt file or silently returns partial data. Here, tasks
stream each file through PyArrow, decompress it and verify its integrity with the gzip checksum.
"""

import gzip
import sys
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType, BinaryType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_SUFFIX = ".gz"

# Approximate size of each decompressed chunk and of each batch returned to Spark.
_BATCH_BYTES = 1 << 18


def read_gzip_lines(files: DataFrame) -> DataFrame:
    """Explode each row into one row per line of the file at its ``path`` URI, preserving order.

    ``value`` holds the line's bytes without the trailing LF. A truncated, corrupt or non-gzip file
    ends with a null ``value``. Storage errors still fail the task, which Spark retries.
    """
    schema = StructType([*files.schema]).add("lines", ArrayType(BinaryType()))
    chunks = files.mapInArrow(_read_line_batches, schema)
    return chunks.select(*files.columns, explode("lines").alias("value"))


def _read_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per chunk of ``lines``, not per line. Small files share a batch."""
    for batch in batches:
        row_indices, chunks, buffered_bytes = [], [], 0
        for row_index, path in enumerate(batch["path"].to_pylist()):
            for lines in _decompress_lines(path):
                row_indices.append(row_index)
                chunks.append(pa.array([lines], pa.list_(pa.binary())))
                buffered_bytes += chunks[-1].nbytes
                if buffered_bytes >= _BATCH_BYTES:
                    yield batch.take(row_indices).append_column(
                        "lines", pa.concat_arrays(chunks)
                    )
                    row_indices, chunks, buffered_bytes = [], [], 0
        if chunks:
            yield batch.take(row_indices).append_column(
                "lines", pa.concat_arrays(chunks)
            )


def _decompress_lines(uri: str) -> Iterator[list[bytes | None]]:
    # Unlike Java, PyArrow accepts only ASCII in a URI.
    file_system, path = fs.FileSystem.from_uri(
        quote(uri, ":/@%").replace("s3a://", "s3://", 1)
    )
    with file_system.open_input_stream(path, compression=None) as stream, gzip.open(
        stream
    ) as file:
        try:
            while lines := file.readlines(_BATCH_BYTES):
                yield [line.removesuffix(b"\n") for line in lines]
        except (gzip.BadGzipFile, EOFError, zlib.error):
            yield [None]
