"""Validate uploads before building matrices from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    when,
)

from mixprep.functions.numbers import total
from mixprep.operators.daily import union_tables
from mixprep.plans.uploads.charsets import detect_charset_issues
from mixprep.session import materialize
from mixprep.sources import uploads
from mixprep.sources.tables import read_table
from mixprep.sources.upload_folders import extract_folder_headers, read_upload_files


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and error details for each upload's three files."""
    lines = read_table(spark, data_dir, "upload_lines")
    headers = materialize(uploads.file_headers(lines))
    return validate_files(
        headers,
        aggregate_records_by_day(lines, headers),
        uploads.get_required_headers(),
    )


def validate_upload_folders(
    spark: SparkSession, folder: str, charset: str | None = "UTF-8"
) -> DataFrame:
    """Validate upload folders like ``validate_uploads``, adding ``reason`` and ``charset_finding``.

    An unreadable file, such as one of two files of the same kind, is reported as present but
    invalid, with null statistics. See ``read_upload_files`` for the folder layout and
    ``detect_charset_issues`` for the charset findings.
    """
    keys, (lines, unreadable) = list(uploads.FILE_KEYS), read_upload_files(
        spark, folder, charset
    )
    headers = extract_folder_headers(lines)
    # An upload with only unreadable files must still produce three rows.
    all_files = union_tables([headers, unreadable.select(*keys)])
    checks = validate_files(
        all_files,
        aggregate_records_by_day(lines, headers),
        uploads.get_required_headers(),
    )
    findings = detect_charset_issues(lines).select(
        *keys, col("finding").alias("charset_finding")
    )
    readable_checks = checks.withColumn("reason", file_problem_reason()).join(
        unreadable, keys, "left_anti"
    )
    unreadable_checks = unreadable.withColumns(
        {"present": lit(True), "valid": lit(False)}
    )
    return union_tables(
        [readable_checks.join(findings, keys, "left"), unreadable_checks]
    )


def aggregate_records_by_day(
    lines: DataFrame,
    headers: DataFrame,
    extra_aggregates: Sequence[Column] = (),
    exponents: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse all records in one pass and aggregate them to one row per file and ``date``.

    Each row has the counts that ``validate_files`` needs, plus any ``extra_aggregates``. Bad and
    undated records are grouped under a null date. ``exponents`` and ``carried`` are passed to
    ``parse_records``.

    Audience columns are cast to decimal before aggregation, so that one upload's total cannot
    overflow and fail the whole job.
    """
    records = uploads.get_record_lines(lines, headers)
    parsed = uploads.parse_records(
        records, *uploads.LAYOUTS, exponents=exponents, carried=carried
    )
    is_bad = col("status") == "bad"
    return (
        parsed.withColumns(
            {name: col(name).cast("decimal(19,0)") for name in uploads.AUDIENCE_COLUMNS}
        )
        .groupBy(*uploads.FILE_KEYS, uploads.record_date().alias("date"))
        .agg(
            count("*").alias("record_count"),
            count_if(is_bad).alias("bad_count"),
            F.min("line_no").alias("first_line"),
            F.min(when(is_bad, col("line_no"))).alias("first_bad_line"),
            *extra_aggregates,
        )
    )


def validate_files(
    headers: DataFrame,
    daily_stats: DataFrame,
    required_headers: Mapping[str, list[str] | Column],
) -> DataFrame:
    """Return three validation rows per upload, one for each file kind.

    Takes the outputs of ``file_headers`` and ``aggregate_records_by_day``. A file is ``valid`` if
    it is present, has all ``required_headers``, and has no bad records or duplicate dates. Airing
    logs may have duplicate dates.
    """
    kind = col("file_kind")
    record_count = col("record_count")
    expected_files = headers.select(
        "upload_id", explode(lit(list(required_headers))).alias("file_kind")
    )
    duplicate_date = when((record_count > 1) & (kind != "airings"), col("date"))
    undated_count = when(col("date").isNull(), record_count - col("bad_count"))
    missing_by_kind = (
        when(kind == name, uploads.missing_headers(required_headers[name]))
        for name in required_headers
    )
    file_stats = (
        union_tables([expected_files, daily_stats])
        .groupBy(*uploads.FILE_KEYS)
        .agg(
            total(record_count).alias("record_count"),
            total("bad_count").alias("bad_count"),
            total(undated_count).alias("undated_count"),
            F.min("first_bad_line").alias("first_bad_line"),
            F.min(duplicate_date).alias("first_repeated_date"),
        )
    )
    checks = file_stats.join(headers, list(uploads.FILE_KEYS), "left").select(
        *uploads.FILE_KEYS,
        col("header_line").isNotNull().alias("present"),
        coalesce(*missing_by_kind).alias("missing_columns"),
        *file_stats.drop(*uploads.FILE_KEYS).columns,
    )
    return checks.withColumn("valid", file_problem_reason().isNull())


def get_file_problems(
    checks: DataFrame, unreadable: DataFrame | None = None
) -> DataFrame:
    """Return the ``reason`` for each invalid file. Reasons in ``unreadable`` take precedence."""
    invalid = checks.select(
        *uploads.FILE_KEYS, file_problem_reason().alias("reason")
    ).dropna()
    if unreadable is None:
        return invalid
    return invalid.join(unreadable, list(uploads.FILE_KEYS), "left_anti").unionByName(
        unreadable
    )


def file_problem_reason() -> Column:
    """Return a message for the first failed check in a ``validate_files`` row, or null if valid."""

    def format_reason(prefix: str, detail_column: str) -> Column:
        return concat(lit(prefix), col(detail_column).cast("string"))

    return coalesce(
        when(~col("present"), "the file is missing"),
        when(
            col("missing_columns") != "",
            format_reason("the header lacks ", "missing_columns"),
        ),
        format_reason("the first bad record is on line ", "first_bad_line"),
        format_reason("several records are dated ", "first_repeated_date"),
    )
