"""Audits of which days and values the matrix rules keep, drop or change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, struct, when

from mixprep.functions.airings import category_count, category_sums, effective_cost
from mixprep.functions.numbers import to_money, zero_if_null
from mixprep.functions.rows import explode_variants
from mixprep.operators.daily import (
    get_latest_sales,
    get_latest_vehicles,
    dated,
    outer_join_daily,
    group_by_day,
)
from mixprep.operators.spine import (
    is_lead_in,
    with_active_vehicles,
    with_feed_spine,
    with_spine,
)
from mixprep.sources.tables import Feeds, read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, CATEGORIES, MONEY_TOTAL_TYPE, VEHICLES


def daily_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day present in any input, with its matrix status (``fate``) and TV cost."""
    feeds = read_feeds(spark, data_dir)
    has_category = category_count() > 0
    daily_airings = group_by_day(feeds.airings).agg(
        count("*").alias("airing_count"),
        count_if(has_category).alias("categorised_count"),
        F.sum(when(has_category, effective_cost())).alias("categorised_cost"),
    )
    return _classify_days(daily_airings, feeds).select(
        *ADVERTISER_KEY,
        "date",
        zero_if_null("airing_count").alias("airing_count"),
        zero_if_null("categorised_count").alias("categorised_count"),
        to_money("categorised_cost").alias("categorised_cost"),
        "has_kpi",
        "has_vehicles",
        "fate",
    )


def preset_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TV and KPI cells that differ between the dense and sparse matrices, with a reason.

    The reasons are ``lead_in`` (only the dense matrix has the day), ``filled_zero`` (it fills a
    missing value with 0) and ``flag_rule`` (it treats flags other than 1 as set). Both flag rules
    are evaluated in a single pass over the airing log.
    """
    feeds = read_feeds(spark, data_dir)
    daily_airings = group_by_day(feeds.airings).agg(
        *category_sums("cost"),
        *category_sums("cost", strict_flags=True, suffix="_strict"),
    )
    source_columns = {f"{name}_raw": (name, f"{name}_strict") for name in CATEGORIES}
    source_columns["kpi_raw"] = ("sales", "sales")
    cells = explode_variants(
        {
            "feature": feature,
            "dense_value": to_money(dense),
            "sparse_value": when(col("on_spine"), col(sparse)).cast(MONEY_TOTAL_TYPE),
        }
        for feature, (dense, sparse) in source_columns.items()
    )
    dense = col("dense_value")
    sparse = col("sparse_value")
    reason = (
        when(col("fate") == "lead_in", "lead_in")
        .when((dense == 0) & sparse.isNull(), "filled_zero")
        .otherwise("flag_rule")
    )
    return (
        _classify_days(daily_airings, feeds)
        .filter(col("fate") != "dropped")
        .select(*ADVERTISER_KEY, "date", "fate", cells)
        .filter(~dense.eqNullSafe(sparse))
        .select(
            *ADVERTISER_KEY, "date", "feature", reason.alias("reason"), dense, sparse
        )
    )


def spine_start_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each advertiser's date-ordered spine with its feed-ordered spine.

    The two match on sorted input. Where they differ, the choice of spine changes the model.
    """
    feeds = read_feeds(spark, data_dir)
    first_airing_position = F.min(struct("airing_id", "received_at")).alias(
        "airing_position"
    )
    kpi_by_day = dated(feeds.kpi, "kpi_date").groupBy(*ADVERTISER_KEY, "date")
    daily_df = outer_join_daily(
        ADVERTISER_KEY,
        airings=group_by_day(feeds.airings).agg(first_airing_position),
        kpi=kpi_by_day.agg(F.min("kpi_row_id").alias("kpi_position")),
    )
    has_anchor = bool_or("anchor_found")
    return (
        with_feed_spine(with_spine(daily_df))
        .filter(col("first_airing").isNotNull())
        .groupBy(
            *ADVERTISER_KEY, col("first_airing").alias("earliest_date"), "anchor_date"
        )
        .agg(
            count_if("on_spine").alias("date_spine_days"),
            has_anchor.alias("anchor_found"),
            when(has_anchor, count_if("on_feed_spine")).alias("feed_spine_days"),
            (has_anchor & bool_and(col("on_spine") == col("on_feed_spine"))).alias(
                "same_spine"
            ),
        )
    )


def _classify_days(daily_airings: DataFrame, feeds: Feeds) -> DataFrame:
    """Join daily airings to sales and vehicles, adding each day's dense matrix status (``fate``)."""
    spend_renames = {f"{name}_spend": name for name in VEHICLES}
    daily_df = outer_join_daily(
        ADVERTISER_KEY,
        airings=daily_airings,
        kpi=get_latest_sales(feeds.kpi),
        vehicles=get_latest_vehicles(feeds.vehicles).withColumnsRenamed(spend_renames),
    )
    status = (
        when(col("on_spine"), "spine")
        .when(is_lead_in(), "lead_in")
        .otherwise("dropped")
    )
    return with_spine(with_active_vehicles(daily_df)).withColumn("fate", status)
