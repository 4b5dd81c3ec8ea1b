"""Validate the mix regression with out-of-sample backtests and bootstrap confidence intervals."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, unix_date

from mixprep.functions.dates import month_start, week_start
from mixprep.models.design import (
    DailyColumns,
    Design,
    build_design,
    load_model_rows,
    per_advertiser,
    select_regression_inputs,
)
from mixprep.models.regression import try_fit_least_squares

INTERVAL_PERCENTILES = (5, 95)

# A resample is singular if its Gram matrix, relative to the full sample's, has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-9


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each advertiser's model on every month after refitting it on all earlier months.

    ``baseline_rmse`` is the error of predicting the training mean. A useful model stays below it.
    """
    month = unix_date(month_start("date")).alias("month")
    input_df = select_regression_inputs(load_model_rows(spark, data_dir), month)
    schema = "month_start int, train_rows long, test_rows long, rmse double, baseline_rmse double"
    metrics_df = per_advertiser(input_df, _backtest_advertiser, schema)
    return metrics_df.withColumn("month_start", date_from_unix_date("month_start"))


def bootstrap_channel_intervals(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 1_000,
    seed: int = 0,
    max_draws: int = 100_000_000,
) -> DataFrame:
    """Compute 90% confidence intervals for the channel effects with a weekly block bootstrap.

    Resampling whole weeks preserves the autocorrelation that classical standard errors ignore.
    The draws depend only on ``seed`` and the advertiser, so results are reproducible.

    Singular resamples are redrawn until there are ``resamples`` valid ones. If that takes more
    than ``max_draws`` draws, the job fails with an error identifying the advertiser.
    """
    week = unix_date(week_start("date")).alias("week")
    input_df = select_regression_inputs(load_model_rows(spark, data_dir), week)
    schema = "term string, coefficient double, lower_bound double, upper_bound double"
    bootstrap_fn = partial(
        _compute_bootstrap_intervals,
        resamples=resamples,
        seed=seed,
        max_draws=max_draws,
    )
    return per_advertiser(input_df, bootstrap_fn, schema)


def _backtest_advertiser(days: DailyColumns) -> Iterator[tuple]:
    design, months = build_design(days), days["month"]
    for month in np.unique(months):
        is_train, is_test = months < month, months == month
        _, x, y = design.varying(is_train)
        _, fit = try_fit_least_squares(x[is_train], y[is_train])
        if fit is not None:
            predictions = fit.predict(x[is_test]), y[is_train].mean()
            rmses = (
                np.sqrt(np.mean((y[is_test] - y_pred) ** 2)) for y_pred in predictions
            )
            yield month, is_train.sum(), is_test.sum(), *rmses


def _compute_bootstrap_intervals(
    days: DailyColumns, resamples: int, seed: int, max_draws: int
) -> Iterator[tuple]:
    design = build_design(days)
    _, fit = try_fit_least_squares(design.x, design.y)
    if fit is None or not design.is_channel.any():
        return
    advertiser = int(days["advertiser_id"][0])
    rng = np.random.default_rng([seed, advertiser % 2**64])
    slopes = _bootstrap_slopes(design, days["week"], resamples, max_draws, rng)
    if len(slopes) < resamples:
        raise RuntimeError(
            f"Advertiser {advertiser}: only {len(slopes)} of {max_draws} resamples had a unique fit"
        )
    lower, upper = np.percentile(
        slopes, INTERVAL_PERCENTILES, axis=0, method="inverted_cdf"
    )
    for index in np.flatnonzero(design.is_channel):
        yield design.terms[index], fit.coefficients[1 + index], lower[index], upper[
            index
        ]


def _bootstrap_slopes(
    design: Design,
    weeks: np.ndarray,
    resamples: int,
    max_draws: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit each resample from a weighted sum of weekly normal equations, without copying rows.

    The equations use an orthonormal basis of the regressors, in which the full sample's Gram
    matrix is the identity and rank deficiency is easy to detect.
    """
    q, r = np.linalg.qr(np.column_stack([np.ones(len(weeks)), design.x]))
    augmented = np.column_stack([q, design.y - design.y.mean()])
    _, week_offsets = np.unique(weeks, return_index=True)
    weekly_systems = np.add.reduceat(
        q[:, :, None] * augmented[:, None, :], week_offsets
    )

    probabilities = np.full(len(week_offsets), 1 / len(week_offsets))
    solutions = np.empty((0, q.shape[1]))
    for _ in range(0, max_draws, resamples):
        draw_counts = rng.multinomial(len(week_offsets), probabilities, resamples)
        systems = np.tensordot(draw_counts, weekly_systems, axes=1)
        systems = systems[
            np.linalg.eigvalsh(systems[:, :, :-1])[:, 0] > _SINGULARITY_TOLERANCE
        ]
        solutions = np.vstack(
            [
                solutions,
                np.linalg.solve(systems[:, :, :-1], systems[:, :, -1:])[:, :, 0],
            ]
        )
        if len(solutions) >= resamples:
            break
    return np.linalg.solve(r, solutions.T).T[:, 1:]
