"""Derived views of the daily matrix: model calendar, centred features, weekly rollup and lags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, var_samp

from mixprep.functions.dates import (
    week_start,
    weekday_indicators,
    weekday_name,
    weekday_number,
)
from mixprep.functions.numbers import center_by_group, to_money
from mixprep.functions.rows import explode_variants
from mixprep.operators.daily import aggregate_by_category, group_by_day
from mixprep.operators.matrix import offset_logs
from mixprep.operators.spine import (
    join_daily_sales,
    calendar_window,
    day_index,
    row_index,
)
from mixprep.plans.matrices.from_feeds import build_feed_matrix, build_spine_matrix
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, CATEGORIES, FEATURES, MONEY_TOTAL_TYPE


def model_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's spine days, for joining external data such as prices to its matrix.

    The day index counts rows rather than calendar days. ``days_skipped`` is the difference between
    the two since the first airing, caused by days without a KPI row.
    """
    feeds = read_feeds(spark, data_dir)
    spine = join_daily_sales(group_by_day(feeds.airings).count(), feeds.kpi).filter(
        "on_spine"
    )
    calendar_day = datediff("date", "first_airing") + 1
    return spine.select(
        *ADVERTISER_KEY,
        "date",
        "first_airing",
        day_index(),
        weekday_number("date").alias("weekday_number"),
        weekday_name("date").alias("weekday_name"),
        *weekday_indicators("date"),
    ).withColumn("days_skipped", calendar_day - col("day_num_increment"))


def center_logs(
    matrix: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = ADVERTISER_KEY,
) -> DataFrame:
    """Mean-centre each log feature within its series and add its per-series sample variance."""
    series_window = Window.partitionBy(*by)
    centered = matrix.select(
        *by,
        "date",
        *(
            center_by_group(col(f"{name}_log"), series_window).alias(f"{name}_centered")
            for name in features
        ),
    )
    return centered.withColumns(
        {
            f"{name}_variance": var_samp(f"{name}_centered").over(series_window)
            for name in features
        }
    )


def centered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean-centred logs of each advertiser's zero-filled matrix, with their variances."""
    return center_logs(build_feed_matrix(read_feeds(spark, data_dir)))


def weekly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the zero-filled matrix's spine days into Monday-to-Sunday weeks, then log-transform."""
    raw_columns = [f"{name}_raw" for name in FEATURES]
    weekly_df = (
        build_spine_matrix(read_feeds(spark, data_dir))
        .groupBy(*ADVERTISER_KEY, week_start("date"))
        .agg(
            count("*").alias("day_count"),
            *(F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name) for name in raw_columns),
        )
    )
    week_num = row_index(ADVERTISER_KEY, "week_start").alias("week_num")
    return weekly_df.select(
        *ADVERTISER_KEY,
        "week_start",
        week_num,
        "day_count",
        *raw_columns,
        *offset_logs(),
    )


def lagged_media_features(
    spark: SparkSession,
    data_dir: str,
    lags: Sequence[int] = (1, 7),
    spans: Sequence[int] = (7, 28),
) -> DataFrame:
    """Return each category's cost per spine day, with lagged values and rolling sums.

    ``lags`` and ``spans`` (the rolling window sizes) are in calendar days, so cost on days without
    a KPI row is still included.
    """
    feeds = read_feeds(spark, data_dir)
    window_frames = {
        "cost": (0, 0),
        **{f"cost_lag_{lag}": (-lag, -lag) for lag in lags},
        **{f"cost_sum_{span}": (1 - span, 0) for span in spans},
    }

    def build_cost_columns(category: str) -> dict[str, Column]:
        return {
            f"{category}_{name}": to_money(
                F.sum(category).over(calendar_window(*frame))
            )
            for name, frame in window_frames.items()
        }

    daily_df = join_daily_sales(
        aggregate_by_category(feeds.airings), feeds.kpi
    ).withColumns(
        {
            name: cost
            for category in CATEGORIES
            for name, cost in build_cost_columns(category).items()
        }
    )
    per_category = explode_variants(
        {
            "category": category,
            **{name: col(f"{category}_{name}") for name in window_frames},
        }
        for category in CATEGORIES
    )
    return daily_df.filter("on_spine").select(*ADVERTISER_KEY, "date", per_category)
