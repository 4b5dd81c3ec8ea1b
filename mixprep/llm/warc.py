"""A content-addressed web archive that deduplicates payloads and preserves WARC record headers.

A record consists of its head, its payload (omitted for revisits) and a blank line. The head is the
exact bytes of the WARC and HTTP headers. ``heads`` references ``payloads`` by SHA-256 address.
Reading joins the two to reconstruct the records and verifies each payload against its address.
``payloads`` is bucketed by that address, so the join shuffles only the heads.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    endswith,
    first,
    get,
    isnotnull,
    least,
    left,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from mixprep.operators.joins import skew_aware_join, lookup_join
from mixprep.session import get_fixed_partition_count, materialize

# Constants defined by the WARC 1.1 format.
LINE_END = "\r\n"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Payloads with more references than this are skewed keys; their records are spread across tasks.
MAX_USES_PER_TASK = 256

_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HEADS_SCHEMA = "address binary, head binary, has_payload boolean, uses bigint"
_PAYLOADS_SCHEMA = "address binary, payload binary, uses bigint"


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 1_000
) -> None:
    """Write one record per ``page_id``, ``url`` and ``html`` row to a new archive at ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest
    ID becomes a response record and the rest become revisit records. Smaller payloads always
    produce response records, but are still deduplicated in storage.

    Null HTML becomes an empty payload, and HTML is never truncated. Whitespace and control
    characters in URLs are percent-encoded, and a null URL becomes ``about:blank``. A null ID sorts
    lowest and is omitted from the header. Duplicate rows produce duplicate records. Other columns
    are ignored, and empty input produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary")
    contents = pages.select(
        "page_id", "url", payload.alias("payload"), _content_address(payload)
    )
    page = struct(col("page_id").alias("id"), _target_uri("url").alias("uri"))
    captures = materialize(
        contents.select(
            "address",
            page.alias("page"),
            sha1("payload").alias("sha1"),
            length("payload").alias("size"),
        )
    )
    originals = captures.groupBy("address").agg(
        F.max("page").alias("original"), F.count("*").alias("uses")
    )
    duplicates = materialize(originals.filter(col("uses") > 1))
    captures = lookup_join(
        captures, duplicates, ["address"], spread_by="page", how="left"
    )
    is_revisit = (
        isnotnull("original")
        & (col("size") >= min_revisit_bytes)
        & ~col("page.id").eqNullSafe(col("original.id"))
    )
    heads = captures.select(
        "address",
        _build_record_head(is_revisit, captured_at).cast("binary").alias("head"),
        (~is_revisit).alias("has_payload"),
        coalesce("uses", lit(1)).alias("uses"),
    )
    _write_archive(heads, contents, path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write the complete WARC records in the ``record`` column to a new archive at ``path``.

    Records round-trip byte for byte. The payload is whatever follows a record's own headers, so
    revisit records have an empty payload. Null rows are dropped; truncated records raise an error.
    """
    record = col("record")
    terminator = lit(RECORD_END.encode())
    # Latin-1 maps each byte to one character, so string offsets equal byte offsets.
    text = decode(record, "ISO-8859-1")
    warc_header, both_headers = (
        substring_index(text, RECORD_END, count) for count in (1, 2)
    )
    has_http = warc_header.rlike("(?im)^Content-Type: *application/http")
    head_size = length(when(has_http, both_headers).otherwise(warc_header)) + len(
        RECORD_END
    )
    error = raise_error(concat(lit("Not a whole WARC record: "), left(text, lit(200))))
    size = when(
        endswith(record, terminator), length(record) - len(RECORD_END)
    ).otherwise(error)
    with_sizes = records.filter(record.isNotNull()).select(
        "record", size.alias("size"), least(head_size, size).alias("head_size")
    )
    payload = substr(record, col("head_size") + 1, col("size") - col("head_size"))
    head = substr(record, lit(1), col("head_size"))
    contents = with_sizes.select(
        _content_address(payload), head.alias("head"), payload.alias("payload")
    )

    heads = materialize(
        contents.select("address", "head", lit(True).alias("has_payload"))
    )
    ref_counts = heads.groupBy("address").agg(F.count("*").alias("uses"))
    _write_archive(
        skew_aware_join(heads, ref_counts, ["address"], spread_by="head"),
        contents,
        path,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return the original bytes of each ``record`` and the ``payload`` it contains or revisits.

    The query fails if a payload is missing or does not match the digest it is stored under.
    """
    (num_buckets,) = spark.read.schema("buckets int").json(f"{path}/layout").first()
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({_PAYLOADS_SCHEMA}) USING parquet"
            f" CLUSTERED BY (address) SORTED BY (address) INTO {num_buckets} BUCKETS LOCATION :folder",
            {"folder": _get_payload_uri(spark, path)},
        )
        payloads = spark.table(table_name)
    heads = spark.read.schema(_HEADS_SCHEMA).parquet(f"{path}/heads")

    def filter_by_skew(df: DataFrame, keep_skewed: bool) -> DataFrame:
        is_skewed = col("uses") > MAX_USES_PER_TASK
        return df.filter(is_skewed if keep_skewed else ~is_skewed).drop("uses")

    unskewed = filter_by_skew(heads, False).join(
        filter_by_skew(payloads, False), "address", "left"
    )
    skewed = lookup_join(
        filter_by_skew(heads, True),
        filter_by_skew(payloads, True),
        ["address"],
        "head",
        "left",
    )
    error = raise_error(concat(lit("Missing or damaged payload "), F.hex("address")))
    verified_payload = when(
        _content_address("payload") == col("address"), col("payload")
    ).otherwise(error)
    verified = unskewed.unionByName(skewed).withColumn("payload", verified_payload)
    body = when(col("has_payload"), col("payload")).otherwise(lit(b""))
    record = concat("head", body, lit(RECORD_END.encode()))
    return verified.select(record.alias("record"), "payload")


def get_header_field(record: Column, name: str) -> Column:
    """Return the first value of the named field in a record's WARC header, or null if absent."""
    header = substring_index(record.cast("string"), RECORD_END, 1)
    values = regexp_extract_all(header, lit(rf"(?i)\r\n{re.escape(name)}: *([^\r]*)"))
    return get(values, 0)


def _write_archive(heads: DataFrame, contents: DataFrame, path: str) -> None:
    """Write ``heads`` unchanged, along with the deduplicated payloads from ``contents``."""
    spark = heads.sparkSession
    heads.write.parquet(f"{path}/heads", compression="zstd")

    num_buckets = get_fixed_partition_count(spark)
    payloads = contents.groupBy("address").agg(
        first("payload").alias("payload"), F.count("*").alias("uses")
    )
    with _temporary_table_name(spark) as table_name:
        writer = payloads.write.bucketBy(num_buckets, "address").sortBy("address")
        writer.saveAsTable(
            table_name,
            "parquet",
            path=_get_payload_uri(spark, path),
            compression="zstd",
        )
    # Write the layout last as a commit marker, so that an incomplete archive cannot be read.
    spark.sql(f"SELECT {num_buckets} AS buckets").write.json(f"{path}/layout")


def _build_record_head(is_revisit: Column, captured_at: datetime) -> Column:
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    original = when(is_revisit, col("original"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page")),
        "WARC-Date": date,
        "WARC-Target-URI": col("page.uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page.id"),
        "Refers-To-Page-ID": original["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(_format_header("WARC/1.1", fields), http_header)


def _format_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Format a header, including its trailing blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), lit(fields[name]).cast("string")) for name in fields
    )
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))


def _record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical bytes."""
    digest = md5(concat_ws(" ", page["id"], page["uri"], F.hex("address")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex digest to the 32-digit Base32 encoding that WARC tools expect."""
    chunks = (
        lpad(conv(substring(sha1_col, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    )
    return translate(
        concat(*chunks), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS
    )


def _target_uri(url_col: str) -> Column:
    def percent_encode(part: Column) -> Column:
        is_unsafe = (length(part) == 1) & (F.ascii(part) <= 0x20)
        return when(is_unsafe, concat(lit("%"), F.hex(part))).otherwise(part)

    parts = regexp_extract_all(url_col, lit(r"[\x00-\x20]|[^\x00-\x20]+"), 0)
    return coalesce(
        array_join(transform(parts, percent_encode), ""), lit("about:blank")
    )


def _content_address(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256)).alias("address")


def _get_payload_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified payloads URI, as the catalog resolves relative paths elsewhere."""
    payload_dir = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/payloads")
    return (
        payload_dir.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(payload_dir)
        .toString()
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, since bucketing requires a catalog entry."""
    table_name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
