"""Screening statistics for selecting a model's features and lags."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    first,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from mixprep.functions.dates import weekday_name, weekday_number
from mixprep.functions.numbers import correlation, zero_if_null, safe_divide, total
from mixprep.functions.rows import explode_variants
from mixprep.operators.daily import aggregate_by_category, get_latest_vehicles
from mixprep.operators.spine import join_daily_sales, calendar_window, is_sales_day
from mixprep.plans.matrices.from_feeds import build_spine_matrix
from mixprep.sources.tables import read_feeds, read_table
from mixprep.vocabulary import (
    ADVERTISER_KEY,
    CATEGORIES,
    FEATURES,
    MEASURE_SUFFIXES,
    MONEY_TOTAL_TYPE,
    VEHICLES,
)

SUNDAY = 7
MIN_CORRELATION_DAYS = 3
MIN_LAG_DAYS = 30


def vehicle_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vehicles each advertiser's matrix includes per measure, and when they ran.

    A vehicle is ``active`` if its total is positive, so a fully refunded vehicle is inactive.
    """
    unpivoted = explode_variants(
        {
            "vehicle": name,
            "measure": measure,
            "value": col(f"{name}_{suffix}").cast(MONEY_TOTAL_TYPE),
        }
        for name in VEHICLES
        for measure, suffix in MEASURE_SUFFIXES.items()
    )
    positive_date = when(col("value") > 0, col("date"))
    return (
        get_latest_vehicles(read_table(spark, data_dir, "vehicles"))
        .select(*ADVERTISER_KEY, "date", unpivoted)
        .groupBy(*ADVERTISER_KEY, "vehicle", "measure")
        .agg(
            F.sum("value").cast(MONEY_TOTAL_TYPE).alias("total"),
            (total("value") > 0).alias("active"),
            count(positive_date).alias("positive_days"),
            F.min(positive_date).alias("first_date"),
            F.max(positive_date).alias("last_date"),
        )
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales and national TV cost by weekday, plus sales indexed to Sunday."""
    feeds = read_feeds(spark, data_dir)
    day_count = count("*")
    profile = (
        join_daily_sales(aggregate_by_category(feeds.airings), feeds.kpi)
        .filter(is_sales_day())
        .groupBy(
            *ADVERTISER_KEY,
            weekday_number("date").alias("weekday_number"),
            weekday_name("date").alias("weekday_name"),
        )
        .agg(
            day_count.alias("day_count"),
            safe_divide(total("sales"), day_count).alias("mean_sales"),
            safe_divide(total("national"), day_count).alias("mean_national_cost"),
        )
    )
    sunday_sales = F.max(when(col("weekday_number") == SUNDAY, col("mean_sales")))
    baseline = sunday_sales.over(Window.partitionBy(*ADVERTISER_KEY))
    return profile.withColumn("sales_index", try_divide("mean_sales", baseline))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Pearson correlations of the log features over each advertiser's spine days."""
    feature_names = lit([f"{name}_log" for name in FEATURES])
    index_pairs = combinations(range(len(FEATURES)), 2)
    exploded_pairs = expr(
        f"inline(array({', '.join(f'({a}, {b})' for a, b in index_pairs)})) AS (a, b)"
    )
    x, y = get("logs", "a"), get("logs", "b")
    day_count = count("x")
    pearson = when(day_count >= MIN_CORRELATION_DAYS, correlation(col("x"), col("y")))
    return (
        build_spine_matrix(read_feeds(spark, data_dir))
        .select(
            *ADVERTISER_KEY,
            array(*(f"{name}_log" for name in FEATURES)).alias("logs"),
            array(*(isnotnull(f"{name}_raw") for name in FEATURES)).alias("active"),
        )
        .select("*", exploded_pairs)
        .filter(get("active", "a") & get("active", "b"))
        .withColumns({"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)})
        .groupBy(*ADVERTISER_KEY, "a", "b")
        .agg(day_count.alias("day_count"), pearson.alias("correlation"))
        .select(
            *ADVERTISER_KEY,
            get(feature_names, "a").alias("feature_a"),
            get(feature_names, "b").alias("feature_b"),
            "day_count",
            "correlation",
        )
    )


def lag_correlations(
    spark: SparkSession, data_dir: str, max_lag: int = 14
) -> DataFrame:
    """Correlate sales with each category's cost lagged by 0 to ``max_lag`` calendar days."""
    feeds = read_feeds(spark, data_dir)
    costs = struct(*(col(name).cast("double").alias(name) for name in CATEGORIES))
    lagged_costs = (
        first("costs").over(calendar_window(-lag, -lag)) for lag in range(max_lag + 1)
    )
    sales = col("sales")
    by_lag = (
        join_daily_sales(aggregate_by_category(feeds.airings), feeds.kpi)
        .withColumns({"costs": costs, "sales": sales.cast("double")})
        .withColumn("history", array(*lagged_costs))
        .filter(is_sales_day())
        .select(
            *ADVERTISER_KEY, sales, posexplode("history").alias("lag_days", "lagged")
        )
        .groupBy(*ADVERTISER_KEY, "lag_days")
        .agg(
            count("*").alias("day_count"),
            *(
                correlation(sales, zero_if_null(f"lagged.{name}")).alias(name)
                for name in CATEGORIES
            ),
        )
        .filter(col("day_count") >= MIN_LAG_DAYS)
    )
    return by_lag.unpivot(
        [*ADVERTISER_KEY, "lag_days", "day_count"],
        list(CATEGORIES),
        "category",
        "correlation",
    ).select(*ADVERTISER_KEY, "category", "lag_days", "day_count", "correlation")
