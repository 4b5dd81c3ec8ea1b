"""Estimate each channel's advertising carryover by grid search over adstock decay rates."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from mixprep.models.algebra import adstock
from mixprep.models.design import (
    MIN_ROWS,
    DailyColumns,
    stack_columns,
    per_advertiser,
    has_variance,
)
from mixprep.plans.features.adstock import build_daily_channel_costs
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, CHANNELS

DECAYS = np.arange(10) / 10

# Correlations within this absolute tolerance of the maximum are treated as ties.
_TIE_TOLERANCE = 1e-9


def load_costs_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily channel costs for adstock, with ``sales`` on spine days where available."""
    days = build_daily_channel_costs(read_feeds(spark, data_dir))
    sales = when(col("on_spine"), col("kpi")).cast("double")
    return days.select(*ADVERTISER_KEY, "date", *CHANNELS, sales.alias("sales"))


def adstock_decay_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decay (0 to 0.9) whose adstock best correlates with sales, per advertiser and channel.

    Ties go to the smaller decay. Channels with constant cost across days with sales are omitted.
    """
    schema = "channel string, day_count bigint, decay double, correlation double"
    return per_advertiser(load_costs_and_sales(spark, data_dir), _search_decays, schema)


def _search_decays(days: DailyColumns) -> Iterator[tuple]:
    has_sales = ~np.isnan(days["sales"])
    sales = days["sales"][has_sales]
    if len(sales) < MIN_ROWS or not has_variance(sales):
        return
    costs = stack_columns(days, CHANNELS)
    adstocked = adstock(days["day"], costs, DECAYS)[has_sales]
    sales = sales - sales.mean()
    for channel_idx in np.flatnonzero(has_variance(costs[has_sales])):
        candidates = np.flatnonzero(has_variance(adstocked[:, channel_idx]))
        centered = adstocked[:, channel_idx, candidates] - adstocked[
            :, channel_idx, candidates
        ].mean(axis=0)
        correlations = (
            sales
            @ centered
            / (np.linalg.norm(sales) * np.linalg.norm(centered, axis=0))
        )
        best_idx = np.argmax(correlations >= correlations.max() - _TIE_TOLERANCE)
        yield CHANNELS[channel_idx], len(sales), DECAYS[
            candidates[best_idx]
        ], correlations[best_idx]
