"""Geometric adstock: the carryover effect of past advertising on later days."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, pmod, unix_date, when

from mixprep.functions.numbers import zero_if_null
from mixprep.functions.rows import explode_variants
from mixprep.operators.spine import with_active_vehicles, with_spine
from mixprep.plans.matrices.from_feeds import join_daily_feeds
from mixprep.sources.tables import Feeds, read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, CHANNELS, VEHICLES

# Adstock below this is reported as 0.
NEGLIGIBLE_THRESHOLD = 1e-6

# Cumulative decay factor over one block of days. It is far below double precision, but well within
# the range of a double.
_DECAY_PER_BLOCK = 1e-100


def build_daily_channel_costs(feeds: Feeds) -> DataFrame:
    """Return every day with any input, with channel costs as doubles, ``kpi`` and spine columns.

    Null and negative costs become 0. An inactive vehicle is null on all of its advertiser's days.
    """

    def channel_cost(channel: str) -> Column:
        clipped = greatest(col(channel).cast("double"), lit(0.0))
        return (
            when(col(f"{channel}_active"), clipped) if channel in VEHICLES else clipped
        )

    daily_df = with_spine(with_active_vehicles(join_daily_feeds(feeds)))
    costs = (channel_cost(channel).alias(channel) for channel in CHANNELS)
    return daily_df.select(
        *ADVERTISER_KEY, "date", "first_airing", "on_spine", "kpi", *costs
    )


def with_adstock(
    daily_df: DataFrame,
    columns: Sequence[str],
    decay: float,
    by: Sequence[str] = ADVERTISER_KEY,
) -> DataFrame:
    """Replace daily costs with their adstock: ``adstock[t] = cost[t] + decay * adstock[t - 1]``.

    Decay also applies across missing dates. The recursion is unrolled into a running sum of costs
    weighted by ``decay ** -day``. To avoid overflow, the weights reset in every block of days, and
    each block carries over the total of the previous block.
    """
    if not 0 <= decay < 1:
        raise ValueError(f"The decay must be at least 0 and below 1, not {decay}")
    if decay <= _DECAY_PER_BLOCK:
        return daily_df
    block_days = int(math.log(_DECAY_PER_BLOCK, decay))
    epoch_day = unix_date("date")
    decay_factor = F.pow(decay, pmod(epoch_day, block_days))
    series_window = Window.partitionBy(*by).orderBy("_block")
    block_window = Window.partitionBy(*by, "_block").orderBy("date")

    def compute_adstock(name: str) -> Column:
        weighted_sum = F.sum(col(name) / col("_faded"))
        carryover = (
            zero_if_null(weighted_sum.over(series_window.rangeBetween(-1, -1)))
            * decay**block_days
        )
        return (weighted_sum.over(block_window) + carryover) * col("_faded")

    return (
        daily_df.withColumns(
            {"_block": floor(epoch_day / block_days), "_faded": decay_factor}
        )
        .withColumns({name: compute_adstock(name) for name in columns})
        .drop("_block", "_faded")
    )


def adstock_carryover(
    spark: SparkSession, data_dir: str, decay: float = 0.5
) -> DataFrame:
    """Return the adstock of every TV category and active vehicle on each spine day."""
    daily_df = with_adstock(
        build_daily_channel_costs(read_feeds(spark, data_dir)), CHANNELS, decay
    )
    per_channel = explode_variants(
        {"channel": name, "adstock": col(name)} for name in CHANNELS
    )
    adstock = col("adstock")
    return (
        daily_df.filter("on_spine")
        .select(*ADVERTISER_KEY, "date", per_channel)
        .filter(adstock.isNotNull())
        .withColumn(
            "adstock", when(adstock < NEGLIGIBLE_THRESHOLD, 0.0).otherwise(adstock)
        )
    )
