"""Impute missing daily sales, which a matrix would otherwise drop or treat as zero."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    lead,
    least,
    posexplode,
    sequence,
    when,
)

from mixprep.functions.dates import weekday_indicators
from mixprep.models.design import DailyColumns, per_advertiser
from mixprep.models.forecast import fit_robust_ridge, build_sales_features
from mixprep.plans.features.adstock import build_daily_channel_costs
from mixprep.sources.tables import Feeds, read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, CHANNELS

# Every Nth day with reported sales is held out to evaluate the estimates.
TEST_INTERVAL = 10

# Residuals from nearby days are added back, exponentially weighted with this half-life in days.
_LOCAL_HALF_LIFE = 5
_LOCAL_WINDOW_DAYS = 40
# Weight of the zero-residual prior, relative to about 1 for an adjacent day.
_LOCAL_PRIOR_WEIGHT = 4.0


def impute_missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-free daily sales from each advertiser's first airing to its last KPI report.

    ``filled_sales`` is ``reported_sales``, falling back to ``estimated_sales``. ``split_name`` is
    ``missing`` on imputed days, ``test`` on every tenth reported day (excluded from training), and
    ``train`` otherwise. Advertisers with no reported sales are omitted.
    """
    return impute_sales(read_feeds(spark, data_dir))


def impute_sales(feeds: Feeds) -> DataFrame:
    """Impute sales from the given feeds. See ``impute_missing_sales``."""
    window = Window.partitionBy(*ADVERTISER_KEY)
    date = col("date")
    reported_sales = when(col("on_spine"), col("kpi"))
    is_test = count(reported_sales).over(window.orderBy("date")) % TEST_INTERVAL == 0
    last_report = F.max(when(col("on_spine"), date)).over(window)
    in_campaign = date.between(col("first_airing"), last_report)
    gap_end = least(date_sub(lead("date").over(window.orderBy("date")), 1), last_report)
    daily_df = build_daily_channel_costs(feeds).select(
        *ADVERTISER_KEY,
        *CHANNELS,
        reported_sales.alias("reported_sales"),
        when(
            reported_sales.isNotNull(), when(is_test, "test").otherwise("train")
        ).alias("split"),
        in_campaign.alias("wanted"),
        sequence(date, when(in_campaign, gap_end).otherwise(date)).alias("dates"),
        count(reported_sales).over(window).alias("known_days"),
    )
    # Densify the series: explode each input row into its own date and any missing dates after it.
    value_cols = (*CHANNELS, "reported_sales", "split")
    dense_df = (
        daily_df.filter(col("known_days") > 0)
        .select(
            *ADVERTISER_KEY,
            *value_cols,
            "wanted",
            posexplode("dates").alias("later", "date"),
        )
        .withColumns({name: when(col("later") == 0, col(name)) for name in value_cols})
        .fillna(dict.fromkeys(CHANNELS, 0.0) | {"split": "missing"})
    )
    train_sales = when(col("split") == "train", col("reported_sales").cast("double"))
    input_df = dense_df.select(
        "*", train_sales.alias("sales"), *weekday_indicators("date")
    )
    schema = "date int, split_name string, reported_sales decimal(18,2), estimated_sales double"
    filled_sales = coalesce(col("reported_sales").cast("double"), "estimated_sales")
    return per_advertiser(input_df, _estimate_sales, schema).withColumns(
        {"date": date_from_unix_date("date"), "filled_sales": filled_sales}
    )


def _estimate_sales(days: DailyColumns) -> Iterator[tuple]:
    """Estimate sales by robust regression on trend, weekday and adstock, plus local drift."""
    is_train = ~np.isnan(days["sales"])
    # arcsinh is roughly logarithmic for typical sales, but is also defined for zero and refunds.
    scale = np.median(np.abs(days["sales"][is_train])) / 5 or 1.0
    x = build_sales_features(days, is_train)
    y = np.arcsinh(days["sales"][is_train] / scale)
    coefficients, weights = fit_robust_ridge(x[is_train], y, np.ones(len(y)))

    def kernel_sum(values: np.ndarray) -> np.ndarray:
        by_day = np.zeros(len(is_train))
        by_day[is_train] = values
        kernel = 0.5 ** (
            np.abs(np.arange(-_LOCAL_WINDOW_DAYS, _LOCAL_WINDOW_DAYS + 1))
            / _LOCAL_HALF_LIFE
        )
        return np.convolve(by_day, kernel)[_LOCAL_WINDOW_DAYS:-_LOCAL_WINDOW_DAYS]

    drift = kernel_sum(weights * (y - x[is_train] @ coefficients)) / (
        kernel_sum(weights) + _LOCAL_PRIOR_WEIGHT
    )
    estimates = scale * np.sinh(np.clip(x @ coefficients + drift, y.min(), y.max()))
    columns = days["day"], days["split"], days["reported_sales"], estimates
    yield from zip(*(column[days["wanted"]] for column in columns))
