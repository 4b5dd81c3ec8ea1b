"""Incrementally refresh a stored matrix with new, late-arriving and restated rows."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    unix_micros,
    when,
)

from mixprep.functions.airings import category_sums
from mixprep.functions.numbers import total
from mixprep.operators.daily import union_tables
from mixprep.operators.joins import broadcast_if_small
from mixprep.operators.matrix import LAYOUT_COLUMNS, assemble_matrix
from mixprep.plans.matrices.from_feeds import COST_AND_SALES_SETTINGS
from mixprep.session import materialize, new_work_folder
from mixprep.sources.keyed_table import CHANGE_TYPE, BatchLog, KeyedTable, diff_rows
from mixprep.sources.tables import Feeds, read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, CATEGORIES, MONEY_TOTAL_TYPE, VEHICLES

MATRIX_KEYS = (*ADVERTISER_KEY, "date")
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)

_FEED_DATES = ("airing_date", "kpi_date", "vehicle_date")


def folded_days(feeds: Feeds, *further: Column) -> DataFrame:
    """Compute ``join_matrix_inputs`` as a single aggregation over batch or streaming feeds.

    ``further`` adds extra aggregate expressions. Rows without a date are grouped under a null date.
    """
    renamed_feeds = (
        feed.withColumnRenamed(name, "date") for feed, name in zip(feeds, _FEED_DATES)
    )
    return (
        union_tables(renamed_feeds)
        .groupBy(*MATRIX_KEYS)
        .agg(
            *category_sums("cost"),
            *(
                max_by(f"{name}_spend", "vehicle_row_id").alias(name)
                for name in VEHICLES
            ),
            max_by("sales", "kpi_row_id").alias("kpi"),
            (count("airing_id") > 0).alias("has_airings"),
            (count("kpi_row_id") > 0).alias("has_kpi"),
            (count("vehicle_row_id") > 0).alias("has_vehicles"),
            *further,
        )
    )


def rebuild_advertisers(
    matrix: KeyedTable, days: DataFrame, advertisers: DataFrame | None, batch: str
) -> None:
    """Rebuild the given advertisers' matrix rows from ``days`` and merge the differences.

    Each advertiser is rebuilt in full, because one late row can renumber all its days or enable or
    disable a vehicle.
    """
    rebuilt = assemble_matrix(days, COST_AND_SALES_SETTINGS).drop(*LAYOUT_COLUMNS)
    if matrix.exists():
        matrix.merge(diff_rows(matrix.read(advertisers), rebuilt, MATRIX_KEYS), batch)
    else:
        matrix.merge(rebuilt.withColumn(CHANGE_TYPE, lit("inserted")), batch)


class IncrementalMatrix:
    """A stored matrix and its underlying daily aggregates, for feeds with immutable rows.

    Each refresh has a sequential ID, stored in the ``turn`` column. It aggregates only the rows
    received after the high-water mark and rebuilds their advertisers from the stored aggregates.
    The aggregates also track source row counts, which Parquet feeds provide without a full scan.
    A count mismatch reveals deleted rows or rows that arrived with an older timestamp, and only
    then are the full feeds aggregated again.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, MATRIX_KEYS)
        self._days = BatchLog(spark, f"{path}/days", ADVERTISER_KEY)

    def refresh(self, feeds: Feeds, whole_files: bool = False) -> None:
        """Ingest the rows that no earlier refresh has processed.

        Set ``whole_files`` if the feeds are unfiltered file scans. Files written before the last
        such refresh are then skipped.
        """
        file_mtime = (
            unix_micros("_metadata.file_modification_time")
            if whole_files
            else lit(None)
        )
        feeds = Feeds(
            *(feed.withColumn("written", file_mtime.cast("bigint")) for feed in feeds)
        )
        refresh_id = self._fold(feeds)
        last_applied_id = int(self.table.last_batch() or 0)
        if last_applied_id == refresh_id:
            return
        changed_advertisers = None
        if last_applied_id:
            changed_days = self._days.read().filter(col("turn") > last_applied_id)
            changed_advertisers = broadcast_if_small(
                materialize(changed_days.select(*ADVERTISER_KEY).distinct())
            )
        rebuild_advertisers(
            self.table,
            _merged(self._days.read(changed_advertisers)),
            changed_advertisers,
            str(refresh_id),
        )

    def report(self) -> DataFrame:
        """Return the last refresh's ``inserted``, ``updated``, ``deleted`` and ``unchanged`` rows.

        After the initial load, all rows are reported as unchanged.
        """
        last_batch = self.table.last_batch()
        changed = self.table.changes(last_batch).filter(lit(last_batch != "1"))
        unchanged = self.table.read().join(changed, list(MATRIX_KEYS), "left_anti")
        report = changed.unionByName(
            unchanged.withColumn(CHANGE_TYPE, lit("unchanged"))
        )
        return report.select(
            *ADVERTISER_KEY, CHANGE_TYPE, *unchanged.drop(*ADVERTISER_KEY).columns
        )

    def _fold(self, feeds: Feeds) -> int:
        """Sync the daily aggregates with ``feeds`` and return the last refresh ID to change them."""
        if not self._days.exists():
            self._days.append(_aggregate_mergeable_days(feeds, 1), "1")
            return 1
        refresh_id = int(self._days.last_batch())
        source_count = union_tables(feeds).count()
        progress_aggregates = (
            total("rows"),
            F.max("last").cast("string"),
            F.max("written"),
        )
        processed_count, max_received_at, max_file_mtime = (
            self._days.read().agg(*progress_aggregates).first()
        )
        if source_count == processed_count:
            return refresh_id
        refresh_id, is_new = refresh_id + 1, col("received_at") > lit(
            max_received_at
        ).cast("timestamp_ntz")
        is_new &= coalesce(col("written") > max_file_mtime, lit(True))
        incremental_feeds = (
            Feeds(*(feed.filter(is_new) for feed in feeds))
            if processed_count
            else feeds
        )
        self._days.append(
            _aggregate_mergeable_days(incremental_feeds, refresh_id), str(refresh_id)
        )
        if (
            source_count
            != processed_count
            + self._days.changes(str(refresh_id)).agg(total("rows")).first()[0]
        ):
            self._days.replace(self._all_days(feeds, refresh_id))
        return refresh_id

    def _all_days(self, feeds: Feeds, refresh_id: int) -> DataFrame:
        """Aggregate the full feeds. Advertisers with an unchanged row count keep their refresh ID."""
        days = _aggregate_mergeable_days(feeds, refresh_id)
        aggregates = F.sum("rows").alias("known"), F.max("turn").alias("old_turn")
        previous_stats = self._days.read().groupBy(*ADVERTISER_KEY).agg(*aggregates)
        is_unchanged = F.sum("rows").over(Window.partitionBy(*ADVERTISER_KEY)) == col(
            "known"
        )
        last_changed_id = when(is_unchanged, col("old_turn")).otherwise(refresh_id)
        # The full join leaves a null-date row for a fully deleted advertiser, so it is rebuilt too.
        joined = days.join(previous_stats, list(ADVERTISER_KEY), "full")
        return joined.withColumn("turn", last_changed_id).select(*days.columns)


def refresh_dense_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Refresh the matrix stored at ``output`` and return every row with its change type.

    If no matrix exists yet, it is first built from the rows received before ``cutoff`` (UTC). If
    nothing has arrived since the last refresh, the table is unchanged and the previous report is
    returned.
    """
    feeds = read_feeds(spark, data_dir)
    matrix = IncrementalMatrix(
        spark, output or new_work_folder(spark, "refreshed-matrix")
    )
    if not matrix.table.exists():
        is_before_cutoff = col("received_at") < lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        matrix.refresh(Feeds(*(feed.filter(is_before_cutoff) for feed in feeds)))
    matrix.refresh(feeds, whole_files=True)
    return matrix.report()


def _aggregate_mergeable_days(feeds: Feeds, refresh_id: int) -> DataFrame:
    """Compute ``folded_days`` with the metadata needed to merge results across refreshes."""
    max_aggregates = (
        F.max(name).alias(name) for name in ("kpi_row_id", "vehicle_row_id", "written")
    )
    progress_aggregates = count("*").alias("rows"), F.max("received_at").alias("last")
    return folded_days(
        feeds, *max_aggregates, *progress_aggregates, lit(refresh_id).alias("turn")
    )


def _merged(days: DataFrame) -> DataFrame:
    # Partition by advertiser so this aggregation and the downstream windows share one shuffle.
    partitioned = days.dropna(subset="date").repartition(*ADVERTISER_KEY)
    return partitioned.groupBy(*MATRIX_KEYS).agg(
        *(F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name) for name in CATEGORIES),
        *(max_by(name, "vehicle_row_id").alias(name) for name in VEHICLES),
        max_by("kpi", "kpi_row_id").alias("kpi"),
        *(bool_or(f"has_{name}").alias(f"has_{name}") for name in Feeds._fields),
    )
