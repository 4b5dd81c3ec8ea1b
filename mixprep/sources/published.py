"""Versioned outputs that a rerun replaces atomically.

Each write goes to a new numbered subfolder and is committed by pointing ``manifest.json`` at it.
Readers, with or without this library, start from the manifest, so they never see a partial write or
a mix of two writes, and a failed job leaves the previous version current. Versions are never
deleted, and reads and writes never list the version history. Each folder allows a single writer.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index
from pyspark.sql.types import StructType

from mixprep.sources.file_system import Folder

MANIFEST = "manifest.json"

# Label of a full snapshot, which does not depend on earlier versions.
FULL_VERSION_LABEL = "whole"

# Standard CSV options that preserve leading and trailing whitespace.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_VERSION_NAME_PATTERN = r"(\d{8})-([\w.-]+)"
_BATCH_PREFIX = "batch-"


class Version(NamedTuple):
    number: int
    label: str
    name: str
    path: str


class PublishedFolder:
    """A folder of numbered versions on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self.files = Folder(spark, self.path)
        self._spark = spark

    def manifest(self) -> dict[str, Any]:
        """Return the current ``version`` and its metadata, or ``{}`` before the first write."""
        return json.loads(self.files.read_text(MANIFEST) or "{}")

    def current(self) -> Version:
        """Return the most recently published version."""
        if not (manifest := self.manifest()):
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return self._version(manifest["version"])

    def publish_files(self, write_files: Callable[[str], DataFrame]) -> str:
        """Call ``write_files`` with a new folder, publish its files and return the folder.

        ``write_files`` returns one row per ``file``. These rows are saved as CSV in the folder that
        the manifest names as its ``index``, with each ``file`` path relative to the manifest.
        """

        def write_version(version: Version) -> dict[str, str]:
            relative_path = concat(lit(f"{version.name}/files/"), "file")
            index = write_files(f"{version.path}/files").withColumn(
                "file", relative_path
            )
            index.write.csv(f"{version.path}/index", **LOSSLESS_CSV_OPTIONS)
            return {"index": f"{version.name}/index"}

        return f"{self._publish(write_version, FULL_VERSION_LABEL).path}/files"

    def publish_parts(
        self, writer: DataFrameWriter, partition_by: Sequence[str] = ()
    ) -> str:
        """Publish the part files of a ``DataFrameWriter`` using ``publish_files``."""

        def write_parts(folder: str) -> DataFrame:
            writer.partitionBy(*partition_by).save(folder)
            part_files = self._spark.read.load(
                folder, "binaryFile", recursiveFileLookup=True
            )
            relative_path = substring_index("path", "/", -1 - len(partition_by))
            return part_files.select(
                relative_path.alias("file"), col("length").alias("bytes")
            )

        return self.publish_files(write_parts)

    def index(self) -> DataFrame:
        """Read the current version's file index, with all columns as strings."""
        folder = f"{self.path}/{self.current().name}/index"
        return self._spark.read.csv(folder, multiLine=True, **LOSSLESS_CSV_OPTIONS)

    def publish_rows(
        self,
        rows: DataFrame,
        label: str = FULL_VERSION_LABEL,
        partition_by: Sequence[str] = (),
        build_metadata: Callable[[Version], Mapping[str, Any]] = lambda version: {},
        compression: str | None = None,
        rows_per_file: int | None = None,
    ) -> Version:
        """Publish ``rows`` as Parquet. After the write, ``build_metadata`` extends the manifest."""

        def write_version(version: Version) -> dict[str, Any]:
            writer = rows.write.partitionBy(*partition_by)
            if rows_per_file:
                writer = writer.option("maxRecordsPerFile", rows_per_file)
            writer.parquet(version.path, compression=compression)
            return {**build_metadata(version), "schema": rows.schema.jsonValue()}

        return self._publish(write_version, label)

    def read_rows(self, relative_paths: Iterable[str]) -> DataFrame:
        """Read the given versions, or partitions of them, using the current schema."""
        schema = StructType.fromJson(self.manifest()["schema"])
        paths = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        rows = self._spark.read.schema(schema).parquet(*paths)
        # Restore the column order, since Spark puts partition columns last.
        return rows if rows.columns == schema.names else rows.select(*schema.names)

    def last_batch(self) -> str | None:
        """Return the name of the most recently published batch, if any."""
        version_name = self.manifest().get("last_batch")
        return version_name and self._version(version_name).label.removeprefix(
            _BATCH_PREFIX
        )

    def batch_version(self, batch: str) -> str | None:
        """Return the version name for ``batch``, or ``None`` if it was never published."""
        last_batch_version = self.manifest().get("last_batch")
        if last_batch_version and self._version(
            last_batch_version
        ).label == batch_label(batch):
            return last_batch_version
        return self.files.read_text(f"_batches/{batch_label(batch)}")

    def superseded(self) -> list[str]:
        """List the paths of older, unreferenced versions for a retention policy to expire."""
        in_use = self.manifest().get("parts", ())
        current_number = self.current().number
        versions = (
            self._version(name) for name in self.files.names("[0-9]" * 8 + "-*")
        )
        return [
            version.path
            for version in versions
            if version.number < current_number and version.name not in in_use
        ]

    def _publish(
        self, write_version: Callable[[Version], Mapping[str, Any]], label: str
    ) -> Version:
        previous_manifest = self.manifest()
        version = self._claim(
            (
                self._version(previous_manifest["version"]).number
                if previous_manifest
                else 0
            ),
            label,
        )
        manifest = {"version": version.name, **write_version(version)}
        if last_batch_version := previous_manifest.get("last_batch"):
            manifest["last_batch"] = last_batch_version
        if label.startswith(_BATCH_PREFIX):
            # The manifest tracks only one batch, so write a commit marker for the previous one first.
            if last_batch_version:
                self.files.write_text(
                    f"_batches/{self._version(last_batch_version).label}",
                    last_batch_version,
                )
            manifest["last_batch"] = version.name
        self.files.write_text(MANIFEST, json.dumps(manifest))
        return version

    def _claim(self, current_number: int, label: str) -> Version:
        """Reserve a version number not used by any earlier write, including failed attempts."""
        number = next(
            n
            for n in count(current_number + 1)
            if not self.files.exists(f"_attempts/{n}")
        )
        version = self._version(f"{number:08d}-{label}")
        self.files.write_text(f"_attempts/{number}", version.name)
        return version

    def _version(self, name: str) -> Version:
        if not (match := re.fullmatch(_VERSION_NAME_PATTERN, name)):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {name!r}"
            )
        return Version(int(match[1]), match[2], name, f"{self.path}/{name}")


def batch_label(batch: str) -> str:
    """Return the version label for a batch name."""
    return f"{_BATCH_PREFIX}{batch}"


def publish_table(
    rows: DataFrame, path: str, *partition_by: str, rows_per_file: int | None = None
) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``rows`` and return it as read back."""
    folder = PublishedFolder(rows.sparkSession, path)
    version = folder.publish_rows(
        rows, partition_by=partition_by, rows_per_file=rows_per_file
    )
    return folder.read_rows([version.name])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that ``publish_table`` last wrote to ``path``."""
    folder = PublishedFolder(spark, path)
    return folder.read_rows([folder.current().name])
