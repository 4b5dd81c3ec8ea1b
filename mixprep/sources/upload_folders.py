"""Read folders of uploaded files into a table with one row per line.

Files in the same folder form an upload, and that folder's name is its ``upload_id``::

    acme/airings.csv
    acme/kpi.csv
    acme/kpi.csv.charset    optional: the name of the charset of kpi.csv
    acme/vehicles.csv.gz    any CSV file may be compressed with gzip
    acme/config.json        optional

Any of these may also be a directory of Spark part files: ``upload_id=acme/name=kpi.csv/part-*``.
An unusable file is reported as an error row, so that it does not block other uploads.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    contains,
    count_if,
    create_map,
    endswith,
    format_string,
    is_valid_utf8,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    try_element_at,
    url_decode,
    when,
)

from mixprep.functions import csv_fields as csv
from mixprep.functions.numbers import zero_if_null
from mixprep.operators.joins import fits_broadcast, salted_join
from mixprep.session import many_small_files, materialize, new_work_folder
from mixprep.settings import require_choice
from mixprep.sources.gzip_lines import GZIP_SUFFIX, read_gzip_lines
from mixprep.sources.published import publish_table
from mixprep.sources.uploads import FILE_KEYS, file_headers

# Accepted file names for each file kind in an upload folder.
FILE_NAMES = {
    "airings": ("airings.csv", "filteredtvadinstance.csv", "TVadDATA.csv"),
    "kpi": ("kpi.csv", "filteredkpi.csv", "KPIDATA.csv"),
    "vehicles": ("vehicles.csv", "filteredmediavehicle.csv", "media.csv"),
}
CONFIG_NAMES = ("config.json", "configs.txt")

# Suffix of the sidecar file that declares a CSV file's charset.
CHARSET_SUFFIX = ".charset"
# Supported charsets and their aliases, matched ignoring case and punctuation.
CHARSETS = {
    "UTF-8": ("utf8", "utf8sig", "ascii", "usascii"),
    csv.LATIN_1: ("iso88591", "latin1"),
    csv.WINDOWS_1252: ("windows1252", "cp1252"),
    csv.ESCAPED: ("unicodeescape",),
}

# UTF-8 transcoders for the charsets that the lines table does not support directly.
_TRANSCODERS = {
    csv.WINDOWS_1252: csv.windows_1252_as_utf8,
    csv.ESCAPED: csv.escaped_as_utf8,
}

_KIND_BY_FILE_NAME = {
    name: kind for kind, names in FILE_NAMES.items() for name in names
}
_KIND_BY_FILE_NAME |= {
    name + GZIP_SUFFIX: kind for name, kind in _KIND_BY_FILE_NAME.items()
}
_UPLOAD_NAMES = [
    name + suffix for name in _KIND_BY_FILE_NAME for suffix in ("", CHARSET_SUFFIX)
]

# Source columns carried on every line. Other metadata is derived from the path once per split.
_SPLIT_KEYS = ("file_kind", "declares", "path", "split")
_FILE_PATH_COLUMN = "_metadata.file_path"

# Lines compress well but are slow to parse, so tasks are balanced by row count, not by size.
_LINES_PER_CHUNK = 25_000


class UploadFiles(NamedTuple):
    """The result of reading a folder of uploads.

    Attributes:
        lines: One row per line of each readable file.
        problems: ``upload_id``, ``file_kind`` and the failure ``reason`` for each unusable file.
    """

    lines: DataFrame
    problems: DataFrame


def read_upload_files(
    spark: SparkSession,
    folder: str | list[str],
    charset: str | None = "UTF-8",
    only: Collection[tuple[str, str]] | None = None,
) -> UploadFiles:
    """Recursively read the CSV files under ``folder`` whose names are in ``FILE_NAMES``.

    Lines end in LF or CR LF. UTF-8 and Latin-1 lines keep their bytes; others are transcoded to
    UTF-8. Large files are read in splits unless they are compressed. The lines are materialized
    first, which fixes their order and lets even a compressed file be parsed in parallel.

    An empty file is treated as missing. A problem is reported if an upload has several files of one
    kind, or if a file is corrupt gzip, has CR-only line endings or declares an unknown charset.

    Args:
        spark: The Spark session.
        folder: One or more paths containing the upload folders. No other path is listed.
        charset: Default charset for files that declare none. If None, each line of such a file is
            read as UTF-8 if valid and as Latin-1 otherwise.
        only: The ``(upload_id, file_kind)`` pairs to read. No other file is opened.
    """
    if charset is not None:
        require_choice("charset", charset, CHARSETS)
    line = col("value")
    content_length = length(line) - endswith(line, lit(b"\r")).cast("int")
    with many_small_files(spark):
        raw_lines = _read_raw_lines(spark, folder, only).select(
            *_SPLIT_KEYS,
            monotonically_increasing_id().alias("position"),
            substr(line, lit(1), content_length).alias("line_bytes"),
        )
        staged_lines = _rebalance_lines(raw_lines)
    splits = materialize(_summarize_splits(staged_lines))

    valid_splits = splits.filter(isnull("reason"))
    split_lookup = valid_splits.select(
        "path", "split", "upload_id", "shift", "declared"
    )
    is_utf8 = is_valid_utf8(col("line_bytes").cast("string"))
    default_charset = lit(charset or when(is_utf8, "UTF-8").otherwise(csv.LATIN_1))
    line_charset = coalesce("declared", default_charset)
    transcoded = (
        when(line_charset == name, _TRANSCODERS[name](col("line_bytes")))
        for name in _TRANSCODERS
    )
    columns = (
        *FILE_KEYS,
        (col("position") + col("shift")).alias("line_no"),
        when(line_charset.isin(*_TRANSCODERS), "UTF-8")
        .otherwise(line_charset)
        .alias("file_charset"),
        coalesce(*transcoded, "line_bytes").alias("line_bytes"),
    )
    if fits_broadcast(split_lookup):
        lines = staged_lines.join(broadcast(split_lookup), ["path", "split"]).select(
            *columns
        )
    else:
        # Materialize the join, or every pass over the lines would repeat its shuffle and sort.
        joined = salted_join(
            staged_lines, split_lookup, ["path", "split"], spread_by="position"
        )
        lines = _rebalance_lines(joined.select(*columns))
    return UploadFiles(lines, splits.select(*FILE_KEYS, "reason").dropna().distinct())


def extract_folder_headers(lines: DataFrame) -> DataFrame:
    """Return the materialized ``file_headers`` of lines from ``read_upload_files``.

    Those lines are numbered from 1 within each file, so headers can be found without a sort.
    """
    return materialize(file_headers(lines.filter(col("line_no") == 1)))


def filter_upload_files(scan: DataFrame, path: str = _FILE_PATH_COLUMN) -> DataFrame:
    """Filter a batch or streaming file scan to upload CSV files and their charset sidecars.

    Adds the CSV file's ``upload_id``, ``file_kind``, ``name`` and parent ``folder``, plus
    ``declares``, which is true for rows from a charset sidecar.
    """
    matched = _filter_by_file_name(scan, _UPLOAD_NAMES, path)
    name = replace("name", lit(CHARSET_SUFFIX))
    is_sidecar = col("name").endswith(CHARSET_SUFFIX)
    return matched.withColumns(
        {
            "name": name,
            "declares": is_sidecar,
            "file_kind": _literal_map(_KIND_BY_FILE_NAME)[name],
        }
    )


def read_upload_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``upload_id`` and ``config_json`` from the ``CONFIG_NAMES`` files under ``folder``."""
    text = csv.strip_byte_order_mark(col("value").cast("binary")).cast("string")
    with many_small_files(spark):
        files = spark.read.text(folder, recursiveFileLookup=True, wholetext=True)
        configs = _filter_by_file_name(files, CONFIG_NAMES, _FILE_PATH_COLUMN)
        return materialize(configs.select("upload_id", text.alias("config_json")))


def _read_raw_lines(
    spark: SparkSession,
    folder: str | list[str],
    only: Collection[tuple[str, str]] | None,
) -> DataFrame:
    """Read each line's bytes as ``value``, along with the ``_SPLIT_KEYS`` columns."""
    path = col(_FILE_PATH_COLUMN)
    split = col("_metadata.file_block_start")
    is_compressed = path.endswith(GZIP_SUFFIX)

    def filter_requested_files(scan: DataFrame) -> DataFrame:
        rows = filter_upload_files(scan)
        if only is not None:
            # Build a single SQL string to avoid one JVM call per pair.
            key_literals = (
                ", ".join(f"X'{'/'.join(pair).encode().hex()}'" for pair in only)
                or "X''"
            )
            rows = rows.filter(
                f"binary(concat_ws('/', {', '.join(FILE_KEYS)})) IN ({key_literals})"
            )
        return rows.withColumns({"path": path, "split": split})

    text_scan = spark.read.text(folder, recursiveFileLookup=True, lineSep="\n")
    plain_lines = filter_requested_files(text_scan.filter(~is_compressed)).select(
        *_SPLIT_KEYS, col("value").cast("binary")
    )
    # Skip the second file listing if the first one found no compressed files.
    if text_scan.filter(is_compressed).rdd.getNumPartitions() == 0:
        return plain_lines
    binary_scan = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return plain_lines.unionByName(
        read_gzip_lines(
            filter_requested_files(binary_scan.filter(is_compressed)).select(
                *_SPLIT_KEYS
            )
        )
    )


def _rebalance_lines(lines: DataFrame) -> DataFrame:
    """Write ``lines`` so that read tasks get similar row counts, regardless of source file."""
    folder = new_work_folder(lines.sparkSession, "upload-lines")
    return publish_table(lines, folder, rows_per_file=_LINES_PER_CHUNK)


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each CSV split's line number offset (``shift``), declared charset and error reason."""
    text = make_valid_utf8(col("line_bytes").cast("string"))
    normalized_text = nullif(regexp_replace(lower(text), "[^a-z0-9]", ""), lit(""))
    declaration = when(col("declares"), normalized_text).alias("declaration")
    split_stats = lines.groupBy(*_SPLIT_KEYS, declaration).agg(
        count_if(~col("declares")).alias("line_count"),
        F.min("position").alias("first"),
        bool_or(isnull("line_bytes")).alias("damaged"),
        bool_or(contains("line_bytes", lit(b"\r"))).alias("has_cr"),
    )
    # Materialize first so that Spark cannot push the path parsing down to every line.
    splits = filter_upload_files(materialize(split_stats), "path")

    kind_window = Window.partitionBy(*FILE_KEYS)
    preceding_window = kind_window.orderBy("path", "split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_id = when(~col("declares"), struct("name", "folder"))
    min_file = F.min(file_id).over(kind_window)
    max_file = F.max(file_id).over(kind_window)
    file_window = Window.partitionBy(
        *FILE_KEYS, "folder", replace("name", lit(GZIP_SUFFIX))
    )
    is_cr_only = bool_or("has_cr").over(file_window) & (
        F.sum("line_count").over(file_window) == 1
    )
    min_alias = F.min("declaration").over(file_window)
    max_alias = F.max("declaration").over(file_window)
    charset_by_alias = {
        alias: charset for charset, aliases in CHARSETS.items() for alias in aliases
    }
    declared_charset = try_element_at(_literal_map(charset_by_alias), min_alias)
    duplicate_message = "there are several such files, among them %s and %s"
    reason = (
        when(
            min_file != max_file,
            format_string(duplicate_message, min_file["name"], max_file["name"]),
        )
        .when(bool_or("damaged").over(file_window), "the compressed file is damaged")
        .when(is_cr_only, "its lines end in CR alone, not in LF or CR LF")
        .when(min_alias != max_alias, "several charsets are declared")
        .when(
            isnull(declared_charset),
            concat(lit("the declared charset is unknown: "), min_alias),
        )
    )
    line_offset = (
        zero_if_null(F.sum("line_count").over(preceding_window)) - col("first") + 1
    )
    summary = splits.withColumns(
        {"shift": line_offset, "declared": declared_charset, "reason": reason}
    )
    return summary.filter(~col("declares"))


def _filter_by_file_name(
    scan: DataFrame, names: Collection[str], path: str
) -> DataFrame:
    """Filter to files with the given ``names``, adding ``upload_id``, ``folder`` and ``name``."""
    # The name is evaluated for every line, so avoid a regular expression.
    is_part_file = substring_index(path, "/", -1).startswith("part-")

    def get_segment_from_end(depth: int) -> Column:
        file_tail, part_tail = (
            substring_index(path, "/", -count) for count in (depth, depth + 1)
        )
        return substring_index(
            when(is_part_file, part_tail).otherwise(file_tail), "/", 1
        )

    basename = get_segment_from_end(1)
    parent = get_segment_from_end(2)
    encoded_id = regexp_replace(parent, "^upload_id=(?=.)", "")
    folder = regexp_extract(path, "^(.*?)/[^/]+(?:/part-[^/]*)?$", 1)
    # The path is a URI, so "+" is literal and must not be decoded as a space.
    upload_id = url_decode(replace(encoded_id, lit("+"), lit("%2B")))
    columns = {
        "upload_id": upload_id,
        "folder": folder,
        "name": substring_index(basename, "=", -1),
    }
    accepted_names = [prefix + name for name in names for prefix in ("", "name=")]
    return scan.filter(basename.isin(accepted_names) & (parent != "")).withColumns(
        columns
    )


def _literal_map(entries: dict[str, str]) -> Column:
    return create_map(*(lit(text) for pair in entries.items() for text in pair))
