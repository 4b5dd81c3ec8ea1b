"""Build regression matrices from the airing log and the KPI and vehicle feeds.

Every dated airing is counted, including duplicates. KPI and vehicle reports are deduplicated per
advertiser and day, keeping the highest row id.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import NumericType

from mixprep.operators.daily import (
    current_kpi,
    get_latest_vehicles,
    dated,
    get_latest_rows,
    nullify_non_finite,
)
from mixprep.operators.matrix import (
    ACTIVE_FLAGS,
    LAYOUT_COLUMNS,
    FeedOrder,
    assemble_matrix,
    join_matrix_inputs,
)
from mixprep.operators.spine import with_feed_spine
from mixprep.session import materialize, new_work_folder
from mixprep.settings import MatrixSettings
from mixprep.sources.matrix_files import write_matrix_files
from mixprep.sources.published import publish_table
from mixprep.sources.tables import Feeds, read_feeds
from mixprep.vocabulary import ADVERTISER_KEY

# Settings for the standard matrix used by the features, audits and models.
COST_AND_SALES_SETTINGS = MatrixSettings(kpi="sales")


def join_daily_feeds(
    feeds: Feeds, settings: MatrixSettings = COST_AND_SALES_SETTINGS
) -> DataFrame:
    """Deduplicate the KPI and vehicle feeds and join them to airings with ``join_matrix_inputs``.

    If a series spans several advertisers, their reports are summed.
    """
    dedup_keys = tuple(dict.fromkeys((*settings.by, *ADVERTISER_KEY)))
    kpi = current_kpi(feeds.kpi, dedup_keys)
    vehicles = get_latest_vehicles(feeds.vehicles, dedup_keys)
    if len(dedup_keys) > len(settings.by):
        kpi = _sum_reports_by_series(kpi, settings.by)
        vehicles = _sum_reports_by_series(vehicles, settings.by)
    return join_matrix_inputs(feeds.airings, kpi, vehicles, settings)


def build_feed_matrix(
    feeds: Feeds, settings: MatrixSettings = COST_AND_SALES_SETTINGS
) -> DataFrame:
    """Build the matrix described by ``settings`` as a lazy plan over the raw feeds."""
    return assemble_matrix(join_daily_feeds(feeds, settings), settings).drop(
        *LAYOUT_COLUMNS
    )


def build_spine_matrix(feeds: Feeds) -> DataFrame:
    """Build the standard matrix without its lead-in rows."""
    return build_feed_matrix(
        feeds, replace(COST_AND_SALES_SETTINGS, keep_lead_in=False)
    )


def dense_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    by: Sequence[str] = ADVERTISER_KEY,
    kpi: str = "sales",
    measure: str = "cost",
    day_of_week: bool = True,
) -> DataFrame:
    """Build the zero-filled daily matrix for every series, ready for a log-log regression.

    Overwrites the table at ``output``. If ``by`` is empty there is only one series, which is
    written as a single CSV file instead.
    """
    settings = MatrixSettings(kpi, measure, day_of_week, "dense", by)
    return publish_matrix(read_feeds(spark, data_dir), settings, output)


def dense_matrix_impressions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the zero-filled matrix of impressions against visits, without weekday columns."""
    return dense_matrix(
        spark, data_dir, output, kpi="visits", measure="impressions", day_of_week=False
    )


def portfolio_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the zero-filled matrix with all advertisers pooled into one series."""
    return dense_matrix(spark, data_dir, output, by=())


def sparse_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    by: Sequence[str] = ADVERTISER_KEY,
    kpi: str = "sales",
    measure: str = "cost",
    day_of_week: bool = True,
) -> DataFrame:
    """Build the daily matrix with unreported values left null, and write it like ``dense_matrix``."""
    settings = MatrixSettings(kpi, measure, day_of_week, "sparse", by)
    return publish_matrix(read_feeds(spark, data_dir), settings, output)


def feed_order_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse matrix in feed order, as if each advertiser's feeds were uploaded as files.

    The matrix starts at the KPI date of the first *logged* airing and includes the days first
    reported from that point on, numbered by ``row_index``. Advertisers with no KPI row for that
    date are omitted.
    """
    feeds = read_feeds(spark, data_dir)
    settings = replace(COST_AND_SALES_SETTINGS, preset="sparse")
    kpi_reports = dated(feeds.kpi, "kpi_date")
    first_position = F.min("kpi_row_id").alias("position")
    daily_df = join_matrix_inputs(
        feeds.airings.withColumn("position", struct("airing_id", "received_at")),
        get_latest_rows(
            kpi_reports, [*ADVERTISER_KEY, "date"], "kpi_row_id", first_position
        ),
        get_latest_vehicles(feeds.vehicles),
        settings,
        FeedOrder(airings="position", kpi="position"),
    )
    anchored = with_feed_spine(daily_df).filter("anchor_found")
    return assemble_matrix(anchored, settings, in_feed_order=True).drop(*ACTIVE_FLAGS)


def publish_matrix(
    feeds: Feeds, settings: MatrixSettings, output: str | None = None
) -> DataFrame:
    """Build a matrix from raw feeds, overwrite the previous output and return the matrix."""
    matrix = assemble_matrix(join_daily_feeds(feeds, settings), settings)
    output = output or new_work_folder(matrix.sparkSession, f"{settings.preset}-matrix")
    if settings.by:
        return publish_table(matrix.drop(*LAYOUT_COLUMNS), output)
    matrix = materialize(matrix)
    write_matrix_files(matrix, output, ())
    return matrix.drop(*LAYOUT_COLUMNS)


def _sum_reports_by_series(reports: DataFrame, by: Sequence[str]) -> DataFrame:
    metric_columns = [
        field.name
        for field in reports.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (*by, *ADVERTISER_KEY)
    ]
    sums = (F.sum(name).alias(name) for name in metric_columns)
    return nullify_non_finite(reports).groupBy(*by, "date").agg(*sums)
