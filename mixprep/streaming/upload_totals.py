"""Incrementally aggregate uploaded airing logs by day and category as their lines arrive."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, percentile_approx

from mixprep.functions.airings import effective_cost
from mixprep.functions.numbers import sum_money
from mixprep.operators.arrivals import DEFAULT_BATCHES
from mixprep.operators.daily import dated, explode_categories
from mixprep.operators.joins import broadcast_if_small, lookup_join
from mixprep.session import cached
from mixprep.sources import uploads
from mixprep.sources.keyed_table import BatchLog, InsertOnlyTable, KeyedTable
from mixprep.sources.tables import read_table
from mixprep.streaming.runtime import StreamJob, replay_deliveries

_TOTAL_KEYS = ("upload_id", "date", "category")


def keep_upload_totals(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain each upload's daily airing count and cost per category in ``<folder>/table``.

    A file's lines arrive in order but may span micro-batches, so its header is stored when first
    seen. Malformed records, and all lines of files missing a required column, are written to
    ``<folder>/quarantine`` with a ``reason``.
    """
    spark = lines.sparkSession
    header_table = InsertOnlyTable(spark, f"{folder}/headers", uploads.FILE_KEYS)
    quarantine = BatchLog(spark, f"{folder}/quarantine")
    totals_table = KeyedTable(spark, f"{folder}/table", _TOTAL_KEYS)
    missing_columns = uploads.missing_headers(uploads.get_required_headers()["airings"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = str(batch_id)
        with cached(_resolve_headers(batch_df, header_table, batch_key)) as headers:
            record_lines = uploads.get_record_lines(
                batch_df, headers.filter(missing_columns == "")
            )
            invalid_files = headers.filter(missing_columns != "").select(
                *uploads.FILE_KEYS,
                concat(lit("the header lacks "), missing_columns).alias("reason"),
            )
            rejected_lines = lookup_join(
                batch_df, invalid_files, uploads.FILE_KEYS, spread_by="line_no"
            )
            with cached(uploads.parse_records(record_lines, "airings")) as records:
                bad_records = records.filter("status = 'bad'").withColumn(
                    "reason", lit("bad record")
                )
                quarantine.append(
                    rejected_lines.unionByName(
                        bad_records.select(*rejected_lines.columns)
                    ),
                    batch_key,
                )
                with cached(_aggregate_daily_totals(records)) as batch_totals:
                    _upsert_totals(totals_table, batch_totals, batch_key)

    writer = lines.filter(col("file_kind") == "airings").writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(spark, folder, writer, totals_table.read)


def stream_csv_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploaded airing logs in several batches and return their totals."""
    lines = read_table(spark, data_dir, "upload_lines")
    return replay_deliveries(
        {"upload_lines": lines}, _build_line_range_filters(lines), keep_upload_totals
    )


def _resolve_headers(
    lines: DataFrame, header_table: InsertOnlyTable, batch_key: str
) -> DataFrame:
    """Return the header of each file in a batch, storing a new file's first line as its header."""
    with cached(uploads.file_headers(lines)) as headers:
        header_table.insert(headers, batch_key)
    return header_table.read(lines.select(*header_table.keys).distinct())


def _aggregate_daily_totals(records: DataFrame) -> DataFrame:
    return (
        dated(explode_categories(records), "airing_date")
        .groupBy(*_TOTAL_KEYS)
        .agg(
            count("*").alias("airing_count"), sum_money(effective_cost()).alias("cost")
        )
    )


def _upsert_totals(
    totals_table: KeyedTable, updates: DataFrame, batch_key: str
) -> None:
    if totals_table.exists():
        existing_totals = totals_table.read(
            broadcast_if_small(updates.select(*_TOTAL_KEYS))
        )
        updates = (
            updates.unionByName(existing_totals)
            .groupBy(*_TOTAL_KEYS)
            .agg(
                F.sum("airing_count").alias("airing_count"),
                sum_money("cost").alias("cost"),
            )
        )
    totals_table.upsert(updates, batch_key)


def _build_line_range_filters(
    lines: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> list[Column]:
    """Build filters for consecutive ``line_no`` ranges of similar row count, to split long files."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (boundaries,) = lines.agg(percentile_approx("line_no", quantiles)).first()
    cumulative_filters = [
        lit(False),
        *(col("line_no") <= bound for bound in boundaries or ()),
        lit(True),
    ]
    return [current & ~previous for previous, current in pairwise(cumulative_filters)]
