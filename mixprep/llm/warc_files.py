"""Read and write standard WARC files, the import and export format of the archive."""

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, substr

from mixprep.llm.batches import SLICE_BYTES
from mixprep.llm.warc import LINE_END, RECORD_END

_GZIP_MAGIC = b"\x1f\x8b"


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files in ``path`` into one binary ``record`` per row.

    A task loads each raw file into memory (Spark's limit is 2 GB) and decompresses it as a stream.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _parse_records(content.as_py()):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.select("content").mapInArrow(split_records, "record binary")


def export_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory as one gzipped WARC file per partition."""
    unterminated = substr("record", lit(1), length("record") - len(RECORD_END))
    records.select(unterminated.cast("string")).write.text(
        path, "gzip", lineSep=RECORD_END
    )


def _parse_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    header_lines, content_length = [], 0
    while line := stream.readline():
        header_lines.append(line)
        name, _, value = line.partition(b":")
        if name.lower() == b"content-length":
            content_length = int(value)
        elif line == LINE_END.encode():
            body = stream.read(content_length + len(RECORD_END))
            if body[content_length:] != RECORD_END.encode():
                break
            yield b"".join([*header_lines, body])
            header_lines, content_length = [], 0
    if header_lines:
        raise ValueError(f"Not a whole WARC record: {b''.join(header_lines)[:200]!r}")
