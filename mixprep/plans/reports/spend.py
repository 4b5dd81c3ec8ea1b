"""Exact cost and impression totals for media planning and accounting reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    trunc,
    when,
)

from mixprep.functions.airings import effective_cost, is_national
from mixprep.functions.dates import month_start
from mixprep.functions.numbers import sum_money, safe_divide, total
from mixprep.functions.rows import explode_variants
from mixprep.operators.daily import (
    airing_aggregates,
    get_latest_vehicles,
    dated,
    explode_categories,
)
from mixprep.sources.tables import read_feeds, read_table
from mixprep.vocabulary import ADVERTISER_KEY, VEHICLES


def aggregate_category_days(airings: DataFrame) -> DataFrame:
    """Aggregate airing count, cost and impressions by advertiser, day and category."""
    category_airings = dated(explode_categories(airings), "airing_date")
    return category_airings.groupBy(*ADVERTISER_KEY, "date", "category").agg(
        *airing_aggregates()
    )


def daily_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the airing log by day and category. An airing counts in each of its categories."""
    return aggregate_category_days(read_table(spark, data_dir, "airings"))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost, impressions, CPM and cost share for each active channel."""
    feeds = read_feeds(spark, data_dir)
    tv_rows = dated(explode_categories(feeds.airings), "airing_date").select(
        *ADVERTISER_KEY,
        "date",
        col("category").alias("channel"),
        effective_cost().alias("cost"),
        "impressions",
    )
    unpivoted_vehicles = explode_variants(
        {
            "channel": name,
            "cost": col(f"{name}_spend"),
            "impressions": col(f"{name}_impressions"),
        }
        for name in VEHICLES
    )
    cost = col("cost")
    impressions = col("impressions")
    monthly_cost = F.sum(cost).over(Window.partitionBy(*ADVERTISER_KEY, "month_start"))
    return (
        tv_rows.unionByName(
            get_latest_vehicles(feeds.vehicles).select(
                *ADVERTISER_KEY, "date", unpivoted_vehicles
            )
        )
        .groupBy(*ADVERTISER_KEY, month_start("date"), "channel")
        .agg(sum_money(cost).alias("cost"), total(impressions).alias("impressions"))
        .filter((cost != 0) | (impressions != 0))
        .withColumns(
            {
                "cpm": safe_divide(cost * 1000, impressions),
                "cost_share": safe_divide(cost, monthly_cost),
            }
        )
    )


def placement_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up TV cost and impressions by advertiser, quarter and placement type, with subtotals.

    ``level_no`` is the number of dimensions a row is grouped by, which distinguishes a subtotal
    from a null placement type. Subtotals are computed from monthly aggregates, not the raw log.
    Each month holds a bitmask of its air days, so distinct days are counted without daily rows.
    """
    dimensions = (*ADVERTISER_KEY, "quarter_start", "placement_type")
    day_bit = expr("shiftleft(1L, day(date))")
    monthly_totals = (
        dated(read_table(spark, data_dir, "airings"), "airing_date")
        .groupBy(
            *ADVERTISER_KEY, "placement_type", trunc("date", "month").alias("month")
        )
        .agg(*airing_aggregates(), bit_or(day_bit).alias("days"))
        .withColumn("quarter_start", trunc("month", "quarter"))
    )
    rollup_columns = {
        name: when(col("level_no") > index, col(name))
        for index, name in enumerate(dimensions)
    }
    aggregates = (
        total("airing_count").alias("airing_count"),
        sum_money("cost").alias("cost"),
        total("impressions").alias("impressions"),
    )
    return (
        monthly_totals.withColumn(
            "level_no", explode(sequence(lit(0), lit(len(dimensions))))
        )
        .withColumns(rollup_columns)
        .groupBy("level_no", *dimensions, "month")
        .agg(*aggregates, bit_or("days").alias("days"))
        .groupBy("level_no", *dimensions)
        .agg(*aggregates, total(bit_count("days")).alias("air_days"))
    )


def top_network_cuts(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return each advertiser's top networks by national TV cost, with their cost share.

    The advertiser's total is ranked together with its networks and always sorts first. This lets
    each task keep only its top rows before the shuffle, regardless of the number of networks.
    """
    cost, rank = col("cost"), col("place")
    network_totals = (
        dated(read_table(spark, data_dir, "airings"), "airing_date")
        .filter(is_national() & col("network").isNotNull())
        .groupBy(*ADVERTISER_KEY, "network")
        .agg(*airing_aggregates())
        .filter(cost > 0)
    )
    group_keys = [*ADVERTISER_KEY, "network"]
    with_subtotals = network_totals.groupingSets(
        [group_keys, list(ADVERTISER_KEY)], *group_keys
    ).agg(F.sum("airing_count").alias("airing_count"), sum_money(cost).alias("cost"))
    advertiser_window = Window.partitionBy(*ADVERTISER_KEY)
    rank_window = advertiser_window.orderBy(
        cost.desc(), col("network").asc_nulls_first()
    )
    return (
        with_subtotals.withColumn("place", row_number().over(rank_window))
        .filter(rank <= places + 1)
        .select(
            *ADVERTISER_KEY,
            (rank - 1).alias("cost_rank"),
            "network",
            "airing_count",
            cost,
            safe_divide(cost, F.max(cost).over(advertiser_window)).alias("cost_share"),
        )
        .filter(col("cost_rank") > 0)
    )
