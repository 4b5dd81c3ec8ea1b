"""Profile the raw input feeds before any cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from mixprep.functions.dates import month_start
from mixprep.operators.daily import dated, nullify_non_finite, union_tables
from mixprep.sources.tables import read_feeds, read_table
from mixprep.vocabulary import ADVERTISER_KEY, KPI_METRICS, VEHICLE_METRICS

NUMERIC_COLUMNS = {
    "airings": (
        "airing_cost",
        "airing_estimated_value",
        "impressions",
        "local_cover_up",
        "program_analysis",
        "ad_length",
    ),
    "kpi": KPI_METRICS,
    "vehicles": VEHICLE_METRICS,
}


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, zero and negative counts and min/max per numeric input and arrival month."""
    return union_tables(
        _profile_columns(read_table(spark, data_dir, source), source, columns)
        for source, columns in NUMERIC_COLUMNS.items()
    )


def repeated_daily_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate advertiser and date keys in the KPI and vehicle feeds.

    A ``version_count`` of 1 means the same values were re-sent. A higher count means they conflict.
    """
    feeds = read_feeds(spark, data_dir)
    kpi = dated(feeds.kpi, "kpi_date")
    vehicles = dated(feeds.vehicles, "vehicle_date")
    return _find_duplicate_reports(kpi, "kpi", "kpi_row_id", KPI_METRICS).unionByName(
        _find_duplicate_reports(vehicles, "vehicles", "vehicle_row_id", VEHICLE_METRICS)
    )


def _profile_columns(df: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    def column_stats(name: str) -> Column:
        return expr(f"""struct(
                count(*) AS row_count, count(*) - count({name}) AS missing_count,
                count_if({name} = 0) AS zero_count, count_if({name} < 0) AS negative_count,
                double(min({name})) AS min_value, double(max({name})) AS max_value
            ) AS {name}""")

    return (
        nullify_non_finite(df)
        .groupBy(month_start("received_at"))
        .agg(*map(column_stats, columns))
        .unpivot("month_start", list(columns), "column_name", "summary")
        .select(lit(source).alias("source"), "column_name", "month_start", "summary.*")
    )


def _find_duplicate_reports(
    reports: DataFrame, source: str, row_id: str, metrics: Sequence[str]
) -> DataFrame:
    daily_counts = reports.groupBy(
        lit(source).alias("source"), *ADVERTISER_KEY, "date"
    ).agg(
        count("*").alias("row_count"),
        count_distinct(struct(*metrics)).alias("version_count"),
        F.min(row_id).alias("first_row_id"),
        F.max(row_id).alias("current_row_id"),
    )
    return daily_counts.filter(col("row_count") > 1)
