"""Detect uploaded files whose encoding does not match their declared charset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    decode,
    is_valid_utf8,
    length,
    octet_length,
    when,
)

from mixprep.functions.csv_fields import LATIN_1
from mixprep.sources.tables import read_table
from mixprep.sources.uploads import FILE_KEYS


def upload_charset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file's bytes against its declared charset.

    A wrong charset does not fail any record. It silently corrupts KPI names and titles, so a
    config no longer matches its KPI. See ``detect_charset_issues`` for the output.
    """
    return detect_charset_issues(read_table(spark, data_dir, "upload_lines"))


def detect_charset_issues(lines: DataFrame) -> DataFrame:
    """Count the non-ASCII and suspect lines in each file and classify it with a ``finding``.

    A non-ASCII line is suspect if it is read as UTF-8 but is invalid UTF-8, or if it is read as
    Latin-1 but is valid UTF-8, which is rare for accented Latin-1 text. The finding is ``ascii`` if
    all lines are ASCII, ``consistent`` if no line is suspect, ``wrong_charset`` if all non-ASCII
    lines are suspect, and ``mixed`` otherwise.
    """
    line_bytes = col("line_bytes")
    is_non_ascii = octet_length(decode(line_bytes, LATIN_1)) > length(line_bytes)
    is_utf8 = is_valid_utf8(line_bytes.cast("string"))
    is_declared_latin1 = col("file_charset") == LATIN_1
    is_suspect = is_non_ascii & (is_utf8 == is_declared_latin1)
    counts = lines.groupBy(*FILE_KEYS).agg(
        count("*").alias("line_count"),
        count_if(is_non_ascii).alias("non_ascii_count"),
        count_if(is_suspect).alias("suspect_count"),
        F.min(when(is_suspect, col("line_no"))).alias("first_suspect_line"),
    )
    finding = (
        when(col("non_ascii_count") == 0, "ascii")
        .when(col("suspect_count") == 0, "consistent")
        .when(col("suspect_count") == col("non_ascii_count"), "wrong_charset")
        .otherwise("mixed")
    )
    return counts.withColumn("finding", finding)
