"""Estimate TV launch lift without a mix model, using not-yet-aired advertisers as controls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    lit,
    log,
    struct,
    when,
)

from mixprep.operators.daily import get_first_airing_dates
from mixprep.operators.spine import join_daily_sales, calendar_window
from mixprep.sources.tables import read_feeds

# Mean log changes within this tolerance of 0 are rounding error and are reported as 0.
_ROUNDING_TOLERANCE = 1e-9


def campaign_launch_lift(
    spark: SparkSession, data_dir: str, days_before: int = 14, days_after: int = 27
) -> DataFrame:
    """Return the sales lift relative to controls for each ``day_offset`` from a launch.

    An advertiser's launch is its first airing, and its baseline date is the day before. Its change
    is the difference in log sales from the baseline date to the offset date, and requires positive
    sales on both. Its controls are all advertisers with a change between the same two dates that
    either never launch, or launch after both its launch and those dates. ``lift`` is
    ``mean_change`` minus ``control_change``, both averaged over the advertisers with a change and
    at least one control. Nonzero lift before the launch suggests that trends are not parallel.

    This is the staggered difference-in-differences estimator of Callaway and Sant'Anna (2021).
    Advertisers with the same launch date share their controls, so no pairwise join is needed.
    """
    if min(days_before, days_after) < 0:
        raise ValueError("The days before and after a launch must not be negative")
    feeds = read_feeds(spark, data_dir)
    launch_date = col("first_airing")
    baseline_date = col("date")
    never_aired = launch_date.isNull()
    daily_sales = join_daily_sales(
        get_first_airing_dates(feeds.airings), feeds.kpi
    ).filter(
        (col("sales") > 0)
        & (never_aired | (datediff("date", launch_date) <= days_after))
    )

    # Treat every pre-launch day as a baseline date, for the advertiser's own launch or as a control.
    log_sales = log("sales")
    event_window = calendar_window(1 - days_before, 1 + days_after)
    window_sales = collect_list(struct("date", log_sales.alias("level"))).over(
        event_window
    )
    date_pairs = (
        daily_sales.withColumns({"nearby": window_sales, "level": log_sales})
        .filter(never_aired | (baseline_date < launch_date))
        .select("date", "level", launch_date, explode("nearby").alias("other"))
        .withColumn("day_offset", datediff("other.date", baseline_date) - 1)
        .filter(col("day_offset") != -1)
    )
    log_change = col("other.level") - col("level")
    days_to_launch = datediff(launch_date, baseline_date) - 1
    treated_change = when(days_to_launch == 0, log_change)
    control_change = when(
        never_aired | (days_to_launch > greatest("day_offset", lit(0))), log_change
    )
    cohorts = date_pairs.groupBy(baseline_date, "day_offset").agg(
        count(treated_change).alias("launches"),
        avg(treated_change).alias("own"),
        avg(control_change).alias("control"),
    )

    launch_count = F.sum("launches")
    treated_mean, control_mean = (
        F.sum(col(name) * col("launches")) / launch_count for name in ("own", "control")
    )
    return (
        cohorts.dropna()
        .groupBy("day_offset")
        .agg(
            launch_count.alias("advertiser_count"),
            _zero_if_negligible(treated_mean).alias("mean_change"),
            _zero_if_negligible(control_mean).alias("control_change"),
            _zero_if_negligible(treated_mean - control_mean).alias("lift"),
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) > _ROUNDING_TOLERANCE, value).otherwise(0.0)
