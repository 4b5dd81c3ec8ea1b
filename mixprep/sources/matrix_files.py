"""Read and write matrices as CSV files in the layout that regression scripts expect.

Each file holds one series: a header, an unnamed row index, and only the columns that apply to that
series. Because the columns vary by file, each row is serialized as a line of text. Files have one
line per day, so the data a task reads or writes per series is bounded by the date range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnotnull,
    left,
    length,
    lit,
    map_from_arrays,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_replace,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    url_encode,
    when,
)

from mixprep.operators.matrix import LAYOUT_COLUMNS
from mixprep.sources.file_system import Folder
from mixprep.sources.plain_files import FileStore
from mixprep.sources.published import PublishedFolder, publish_table, read_published
from mixprep.vocabulary import VEHICLES

# Column names and words that are exceptions to the default header capitalization.
_HEADER_OVERRIDES = {"day_num_increment": "dayNumIncrement"}
_ACRONYMS = ("kpi", "vod", "ott", "tv")

_DEFAULT_FILE_NAME = "matrix.csv"
# File systems limit names to 255 bytes.
_MAX_VALUE_LENGTH = 180


def to_header_name(column: str) -> str:
    """Convert a column name to its CSV header, e.g. ``other_tv_raw`` to ``Other_TV_Raw``."""
    words = (
        word.upper() if word in _ACRONYMS else word.capitalize()
        for word in column.split("_")
    )
    return _HEADER_OVERRIDES.get(column, "_".join(words))


def file_name(by: Sequence[str]) -> Column:
    """The name of a series' file, such as ``advertiser_id=17.csv``; without keys ``matrix.csv``.

    Values are URL-encoded, so that none can lead out of its folder. A null leaves just the key, and
    a very long value ends in its hash. Each key but the last is a subfolder.
    """

    def build_path_segment(key: str) -> Column:
        value = url_encode(col(key).cast("string"))
        truncated = concat(left(value, lit(100)), lit("~"), sha2(value, 256))
        safe_value = when(length(value) > _MAX_VALUE_LENGTH, truncated).otherwise(value)
        return concat_ws("=", lit(key), safe_value)

    return (
        concat(concat_ws("/", *map(build_path_segment, by)), lit(".csv"))
        if by
        else lit(_DEFAULT_FILE_NAME)
    )


def serialize_matrices(
    matrix: DataFrame,
    by: Sequence[str],
    column_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per series with its keys, ``file`` name, ``row_count`` and CSV ``text``.

    Args:
        matrix: Rows from ``assemble_matrix``. Nulls become empty fields. A row with a null
            ``row_index`` creates a file for its series but adds no line to it.
        by: The series keys. If empty, a single file is produced.
        column_conditions: Maps additional optional columns to the SQL condition under which a
            series includes them. Columns of inactive vehicles are always omitted.
    """
    columns = [name for name in matrix.columns if name not in (*by, *LAYOUT_COLUMNS)]
    conditions = {
        name: f"{vehicle}_active"
        for vehicle in VEHICLES
        for name in columns
        if name.startswith(f"{vehicle}_")
    } | dict(column_conditions or {})

    def build_field_sql(name: str, value_sql: str) -> str:
        """Return SQL that is null if the series omits the column, so ``concat_ws`` skips it."""
        return (
            f"if({conditions[name]}, {value_sql}, NULL)"
            if name in conditions
            else value_sql
        )

    headers_sql = ", ".join(
        build_field_sql(name, f"'{to_header_name(name)}'") for name in columns
    )
    values_sql = ", ".join(
        build_field_sql(name, f"coalesce(string({name}), '')") for name in columns
    )
    header = expr(f"concat_ws(',', '', {headers_sql})").alias("header")
    line = expr(f"concat_ws(',', string(row_index), {values_sql})").alias("line")
    record = when(isnotnull("row_index"), struct("row_index", line))
    series = matrix.groupBy(*by, header).agg(
        sort_array(collect_list(record)).alias("records")
    )
    return series.select(
        *by,
        file_name(by).alias("file"),
        size("records").alias("row_count"),
        concat_ws("\n", "header", "records.line", lit("")).alias("text"),
    )


def parse_matrix_fields(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``text`` into rows. A file with no data yields one with null ``fields``.

    Each row keeps the other input columns and adds the file's ``header`` line, its zero-based
    ``position`` in the file, and ``fields``, a map from header name to string value.
    """
    lines = split(rtrim("text", lit("\n")), "\n")
    lines_df = files_df.withColumns({"header": lines[0], "lines": lines}).drop("text")
    records = posexplode_outer(F.slice("lines", 2, size("lines"))).alias(
        "position", "line"
    )
    fields = map_from_arrays(split("header", ","), split("line", ","))
    return (
        lines_df.select("*", records).withColumn("fields", fields).drop("lines", "line")
    )


def write_matrix_files(
    matrix: DataFrame,
    path: str,
    by: Sequence[str],
    column_conditions: Mapping[str, str] | None = None,
) -> str:
    """Replace the export at ``path`` with the ``serialize_matrices`` files and return their folder.

    ``<path>/manifest.json`` points to the export's index, which lists the keys, ``file``,
    ``row_count`` and ``bytes`` of every series. The same tasks write the files and the index.
    Without keys, the single file is also copied to ``<path>/matrix.csv``, which is empty if there
    are no rows.
    """
    spark = matrix.sparkSession
    files_df = serialize_matrices(matrix, by, column_conditions)
    published = PublishedFolder(spark, path)
    folder = published.publish_files(
        lambda output_dir: FileStore(spark, output_dir).write(files_df)
    )
    if not by:
        published.files.write_text(
            _DEFAULT_FILE_NAME,
            Folder(spark, folder).read_text(_DEFAULT_FILE_NAME) or "",
        )
    return folder


def read_matrix_files(spark: SparkSession, path: str, by: Sequence[str]) -> DataFrame:
    """Read the current export with ``parse_matrix_fields``, keeping the ``by`` keys as strings.

    Files are located through the index rather than a directory listing. If a file is missing or its
    size has changed, the job fails with an error that names it.
    """
    published = PublishedFolder(spark, path)
    files_df = FileStore(spark, published.path).read(published.index())
    return parse_matrix_fields(files_df.select(*by, _validated_text()))


def copy_to_fixed_paths(spark: SparkSession, path: str) -> str:
    """Copy the current export at ``path`` to ``<path>/current``, and return that folder.

    This gives each series' file a stable path. Each file is replaced atomically, but the copy as a
    whole is not atomic. Files of series that are no longer exported are truncated, not deleted.
    """
    published = PublishedFolder(spark, path)
    folder = f"{published.path}/current"
    tracking_path = f"{published.path}/current-names"
    relative_name = regexp_replace("file", "^[^/]*/files/", "").alias("file")
    current_names = tracked_names = published.index().select(relative_name)
    if PublishedFolder(spark, tracking_path).manifest():
        tracked_names = current_names.union(
            read_published(spark, tracking_path)
        ).distinct()
    # Until the copy completes, the tracking table lists every file that may contain rows.
    stale_files = (
        publish_table(tracked_names, tracking_path)
        .subtract(current_names)
        .withColumn("text", lit(""))
    )

    files_df = (
        FileStore(spark, published.path)
        .read(published.index())
        .select(relative_name, _validated_text())
    )
    FileStore(spark, folder).write(files_df.union(stale_files)).write.format(
        "noop"
    ).mode("append").save()
    publish_table(current_names, tracking_path)
    return folder


def _validated_text() -> Column:
    size_matches = octet_length("text") == col("bytes").cast("bigint")
    error = raise_error(concat(lit("Not the file that was exported: "), "file"))
    return when(size_matches, col("text")).otherwise(error).alias("text")
