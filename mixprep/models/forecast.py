"""Forecast sales from an advertiser's history and its known media plan."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, date_from_unix_date, desc, expr, when

from mixprep.models.algebra import adstock
from mixprep.models.design import (
    DailyColumns,
    stack_columns,
    is_model_row,
    per_advertiser,
    has_variance,
)
from mixprep.plans.matrices.from_feeds import build_feed_matrix
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, CHANNELS, WEEKDAYS

HORIZON_DAYS = 14
MIN_ROWS = 40

# The model is a ridge regression of log sales on trend, weekdays and saturated adstock.
_DECAYS = np.array([0.5])
_PENALTY = 3.0

# Channels whose mean adstock over the training days is below this are treated as inactive.
_MIN_SALES = 0.01

# Half-lives for down-weighting older days, and for the recent residuals that adjust the forecast.
_HISTORY_HALF_LIFE = 180
_LEVEL_HALF_LIFE = 10

# Residuals above this multiple of the median absolute residual are down-weighted as outliers.
_HUBER_THRESHOLD = 2.0
_IRLS_ITERATIONS = 5


def sales_holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual sales for each advertiser's last 14 modelled days."""
    return forecast_holdout(build_feed_matrix(read_feeds(spark, data_dir)))


def forecast_holdout(matrix: DataFrame) -> DataFrame:
    """Hold out the last model rows of each advertiser in a dense matrix and forecast them.

    The only training target is ``known_log``, which is null from the first holdout day onwards.
    """
    advertiser_window = Window.partitionBy(*ADVERTISER_KEY)
    is_valid = is_model_row()
    rows_remaining = count_if(is_valid).over(advertiser_window.orderBy(desc("date")))
    days = matrix.select(
        *ADVERTISER_KEY,
        "date",
        *WEEKDAYS,
        *(expr(f"greatest(double({name}_raw), 0) AS {name}") for name in CHANNELS),
        when(is_valid & (rows_remaining > HORIZON_DAYS), col("kpi_log")).alias(
            "known_log"
        ),
        when(is_valid & (rows_remaining <= HORIZON_DAYS), col("kpi_raw")).alias(
            "actual_sales"
        ),
        count_if(is_valid).over(advertiser_window).alias("row_count"),
    )
    schema = "date int, actual_sales decimal(28,2), predicted_sales double"
    forecasts = per_advertiser(
        days.filter(col("row_count") >= MIN_ROWS), _forecast_advertiser, schema
    )
    return forecasts.withColumn("date", date_from_unix_date("date"))


def _forecast_advertiser(days: DailyColumns) -> Iterator[tuple]:
    is_train = ~np.isnan(days["known_log"])
    is_holdout = np.not_equal(days["actual_sales"], None)
    y = days["known_log"][is_train]
    x = build_sales_features(days, is_train)
    age = np.arange(len(y))[::-1]
    coefficients, huber_weights = fit_robust_ridge(
        x[is_train], y, 0.5 ** (age / _HISTORY_HALF_LIFE)
    )
    level_shift = np.average(
        y - x[is_train] @ coefficients,
        weights=huber_weights * 0.5 ** (age / _LEVEL_HALF_LIFE),
    )
    predicted_log = np.clip(
        x[is_holdout] @ coefficients + level_shift, y.min() - 1, y.max() + 1
    )
    yield from zip(
        days["day"][is_holdout], days["actual_sales"][is_holdout], np.exp(predicted_log)
    )


def build_sales_features(days: DailyColumns, is_train: np.ndarray) -> np.ndarray:
    """Build an intercept and standardised regressors, clipped to their range in the training set."""
    row_count = len(is_train)
    adstocked = adstock(days["day"], stack_columns(days, CHANNELS), _DECAYS).reshape(
        row_count, -1
    )
    mean_adstock = adstocked[is_train].mean(axis=0)
    media = np.log1p(
        adstocked[:, mean_adstock > _MIN_SALES]
        / mean_adstock[mean_adstock > _MIN_SALES]
    )
    x = np.column_stack([np.arange(row_count), stack_columns(days, WEEKDAYS), media])
    x = x[:, has_variance(x[is_train])]
    x = np.clip(x, x[is_train].min(axis=0), x[is_train].max(axis=0))
    return np.column_stack(
        [np.ones(row_count), (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)]
    )


def fit_robust_ridge(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a Huber ridge regression by IRLS and return the coefficients and per-row Huber weights.

    The first coefficient is not penalised.
    """
    penalty = np.diag([0.0] + [_PENALTY] * (x.shape[1] - 1))
    huber_weights = np.ones(len(y))
    for _ in range(_IRLS_ITERATIONS):
        weighted_xt = x.T * (weights * huber_weights)
        coefficients = np.linalg.solve(weighted_xt @ x + penalty, weighted_xt @ y)
        abs_residuals = np.abs(y - x @ coefficients)
        threshold = max(_HUBER_THRESHOLD * np.median(abs_residuals), 1e-9)
        huber_weights = threshold / np.maximum(abs_residuals, threshold)
    return coefficients, huber_weights
