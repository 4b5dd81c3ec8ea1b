"""Read and write small files with deterministic names directly on the executors.

Spark's built-in writers generate their own file names and commit all files in a single process.
Here each row is one file, so neither names nor contents are ever collected in one place.
The folder must be on a file system that PyArrow can reach: a shared mount, HDFS or an object store.
"""

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from mixprep.session import get_fixed_partition_count
from mixprep.sources.file_system import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A per-file operation: takes the file system, folder and row, and returns the result column value.
_Action = Callable[[fs.FileSystem, str, dict], object]


class FileStore:
    """Distributed file operations under a folder. The ``file`` column is a path relative to it.

    Methods are lazy and run only when their result is evaluated. They are idempotent, so lost,
    retried or speculative tasks produce the same files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._uri = Folder(spark, folder).uri().replace("s3a://", "s3://", 1)

    def write(self, files: DataFrame) -> DataFrame:
        """Write each file atomically and return the rows with ``text`` replaced by ``bytes``."""
        return self._for_each(files, _write_file, "bytes bigint")

    def read(self, files: DataFrame) -> DataFrame:
        """Add each file's contents as ``text``, which is null if the file does not exist."""
        repartitioned = files.repartition(
            get_fixed_partition_count(files.sparkSession), "file"
        )
        return self._for_each(repartitioned, _read_file, "text string")

    def set_aside(self, files: DataFrame) -> DataFrame:
        """Move each file to its ``kept_as`` path and add ``found``, which is true if it existed."""
        return self._for_each(files, _move_file_aside, "found boolean")

    def _for_each(
        self, files: DataFrame, action: _Action, result_ddl: str
    ) -> DataFrame:
        uri, (result_field,) = self._uri, StructType.fromDDL(result_ddl).fields
        schema = StructType([*files.drop("text").schema, result_field])
        result_type = to_arrow_type(result_field.dataType)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            system, folder = fs.FileSystem.from_uri(uri)
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1)
                    result = pa.array(
                        [action(system, folder, *row.to_pylist())], result_type
                    )
                    yield row.select(schema.names[:-1]).append_column(
                        result_field.name, result
                    )

        return files.mapInArrow(process_batches, schema)


def _write_file(system: fs.FileSystem, folder: str, row: dict) -> int:
    parent, name = posixpath.split(f"{folder}/{row['file']}")
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    content = row["text"].encode()
    system.create_dir(parent)
    with system.open_output_stream(temp_path) as stream:
        stream.write(content)
    system.move(temp_path, f"{parent}/{name}")
    return len(content)


def _read_file(system: fs.FileSystem, folder: str, row: dict) -> str | None:
    try:
        with system.open_input_stream(
            f"{folder}/{row['file']}", compression=None
        ) as stream:
            return stream.read().decode()
    except FileNotFoundError:
        return None


def _move_file_aside(system: fs.FileSystem, folder: str, row: dict) -> bool:
    source, target = (f"{folder}/{row[name]}" for name in ("file", "kept_as"))
    if found := system.get_file_info(source).is_file:
        system.create_dir(posixpath.dirname(target))
        system.move(source, target)
    return found
