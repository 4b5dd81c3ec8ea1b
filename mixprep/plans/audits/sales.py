"""Detect gaps and outliers in a sales series that would distort a regression."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    row_number,
    weekday,
    when,
)

from mixprep.functions.numbers import sum_money, safe_divide, total
from mixprep.operators.daily import airing_aggregates, get_latest_sales, group_by_day
from mixprep.operators.spine import join_daily_sales
from mixprep.sources.tables import read_feeds, read_table
from mixprep.vocabulary import ADVERTISER_KEY

# Minimum number of sales observations a weekday needs before any can be flagged as an outlier.
MIN_WEEKDAY_COUNT = 5


def kpi_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges with missing sales between each advertiser's first and last airing.

    Each gap includes the count and cost of its airings. Gaps are derived from consecutive reported
    dates, so the work does not grow with gap length.
    """
    feeds = read_feeds(spark, data_dir)
    advertiser_window = Window.partitionBy(*ADVERTISER_KEY)
    date = col("date")
    has_sales = col("sales").isNotNull()
    campaign_days = (
        join_daily_sales(
            group_by_day(feeds.airings).agg(*airing_aggregates()), feeds.kpi
        )
        .withColumn(
            "last_airing", F.max(when(col("has_airings"), date)).over(advertiser_window)
        )
        .filter(date.between(col("first_airing"), col("last_airing")))
    )
    # Group days by the last reported date so far, defaulting to the day before the first airing.
    last_reported = F.max(when(has_sales, date)).over(advertiser_window.orderBy("date"))
    intervals = (
        campaign_days.withColumn(
            "after", coalesce(last_reported, date_sub("first_airing", 1))
        )
        .groupBy(*ADVERTISER_KEY, "after", "last_airing")
        .agg(
            total(when(~has_sales, col("airing_count"))).alias("airing_count"),
            sum_money(when(~has_sales, col("cost"))).alias("cost"),
        )
    )
    next_reported = lead("after").over(advertiser_window.orderBy("after"))
    return (
        intervals.withColumn(
            "gap_end", coalesce(date_sub(next_reported, 1), "last_airing")
        )
        .select(
            *ADVERTISER_KEY,
            date_add("after", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "after").alias("gap_days"),
            "airing_count",
            "cost",
        )
        .filter(col("gap_days") > 0)
    )


def kpi_outlier_days(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Return days with sales over ``threshold`` median absolute deviations from the weekday median."""
    deviation = col("sales") - col("median_sales")
    mad = col("median_deviation")
    days = (
        get_latest_sales(read_table(spark, data_dir, "kpi"))
        .dropna(subset="sales")
        .withColumn("weekday", weekday("date"))
        .withColumn("day_count", count("*").over(_weekday_window()))
        .transform(_with_median, col("sales"), "median_sales")
        .transform(_with_median, F.abs(deviation), "median_deviation")
    )
    has_enough_days = col("day_count") >= MIN_WEEKDAY_COUNT
    return days.filter(
        has_enough_days & (mad > 0) & (F.abs(deviation) > mad * threshold)
    ).select(
        *ADVERTISER_KEY,
        "date",
        "sales",
        col("median_sales").cast("double"),
        mad.cast("double"),
        safe_divide(deviation, mad).alias("score"),
    )


def _weekday_window() -> WindowSpec:
    return Window.partitionBy(*ADVERTISER_KEY, "weekday")


def _with_median(days: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the median of ``value`` per advertiser and weekday as a decimal column.

    Spark's built-in median returns a double, which would make the threshold comparison inexact.
    """
    ranked = days.withColumn(
        "rank", row_number().over(_weekday_window().orderBy(value))
    )
    is_middle_rank = (col("rank") * 2 - col("day_count")).between(0, 2)
    median = avg(when(is_middle_rank, value)).over(_weekday_window())
    return ranked.withColumn(name, median.cast("decimal(22,4)")).drop("rank")
