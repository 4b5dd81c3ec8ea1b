"""Sessionize airings into flights: periods of advertising separated by a gap in airings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, when

from mixprep.functions.numbers import sum_money, safe_divide
from mixprep.operators.daily import airing_aggregates, group_by_day
from mixprep.operators.spine import join_daily_sales, calendar_window
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY

BASELINE_DAYS = 7


def campaign_flights(
    spark: SparkSession, data_dir: str, pause_days: int = 7
) -> DataFrame:
    """Return each flight's dates, airings, cost, and mean sales during it and in the prior week.

    A new flight starts after ``pause_days`` or more calendar days without an airing.
    """
    feeds = read_feeds(spark, data_dir)
    date = col("date")
    has_airings = col("has_airings")
    is_after_pause = count_if(has_airings).over(calendar_window(-pause_days, -1)) == 0
    baseline_window = calendar_window(-BASELINE_DAYS, -1)
    baseline_mean = safe_divide(
        F.sum("sales").over(baseline_window), count("sales").over(baseline_window)
    )
    flight_no = count_if("starts_flight").over(
        calendar_window(Window.unboundedPreceding, 0)
    )
    end_date = F.max(when(has_airings, date)).over(
        Window.partitionBy(*ADVERTISER_KEY, "flight_no")
    )
    return (
        join_daily_sales(
            group_by_day(feeds.airings).agg(*airing_aggregates()), feeds.kpi
        )
        .withColumns(
            {
                "starts_flight": has_airings & is_after_pause,
                "mean_before": baseline_mean,
            }
        )
        .withColumn("flight_no", flight_no.cast("int"))
        .withColumn("end_date", end_date)
        .filter(date <= col("end_date"))
        .groupBy(*ADVERTISER_KEY, "flight_no")
        .agg(
            F.min(date).alias("start_date"),
            F.max(date).alias("end_date"),
            F.sum("airing_count").alias("airing_count"),
            sum_money("cost").alias("cost"),
            safe_divide(F.sum("sales"), count("sales")).alias("mean_sales"),
            min_by("mean_before", date).alias("mean_sales_before"),
        )
    )
