"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)


class Folder:
    """A minimal Hadoop ``FileSystem`` wrapper for publishing. Names are relative to one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        root = self._new_path(path)
        file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        # Bypass local checksums: a file and its checksum file cannot be replaced atomically.
        is_local = self._hadoop.LocalFileSystem._java_lang_class.isInstance(file_system)
        self._files = file_system.getRaw() if is_local else file_system
        self._root = file_system.makeQualified(root)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        root_uri = self._root.toUri()
        return f"{root_uri.getScheme()}://{root_uri.getAuthority() or ''}{quote(root_uri.getPath())}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        prefix = self._root.toString()
        statuses = self._files.globStatus(
            self._new_path(f"{escape_glob(prefix)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch the listing as a single string to avoid one JVM call per path.
        array_utils = self._spark._jvm.org.apache.commons.lang3.ArrayUtils
        listing = array_utils.toString(self._hadoop.FileUtil.stat2Paths(statuses))
        return sorted(f",{listing[1:-1]}".split(f",{prefix}/")[1:])

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists(name):
            return None
        with closing(self._files.open(self._path(name))) as file:
            return file.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically, so that readers never see partial contents."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        with closing(self._files.create(temp_path, False)) as file:
            file.write(text.encode())
        if not self._files.rename(temp_path, target_path):
            # HDFS and object stores need the OVERWRITE option to rename onto an existing file.
            rename_enum = getattr(self._hadoop, "Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                target_path.toUri(), self._files.getConf()
            )
            context.rename(temp_path, target_path, options)

    def _path(self, name: str):
        return self._new_path(self._root, name)
