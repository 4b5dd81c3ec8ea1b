"""Response curves that jointly model carry-over and diminishing returns.

Each advertiser's daily sales are modelled as

    sales = intercept + trend + weekday + sum of ceiling * x / (x + half_saturation)

with one term per channel. *x* is the channel's normalised adstock, ``adstock * (1 - decay)``: the
constant daily spend that yields that adstock at steady state. *ceiling* is the channel's maximum
contribution to daily sales, half of which is reached when *x* equals *half_saturation*.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit, sequence, when

from mixprep.models.algebra import adstock, solve_nonnegative_least_squares, residualize
from mixprep.models.carryover import DECAYS, load_costs_and_sales
from mixprep.models.design import (
    MIN_ROWS,
    DailyColumns,
    stack_columns,
    per_advertiser,
    has_variance,
)
from mixprep.vocabulary import CHANNELS

# Candidate half-saturation points, as multiples of a channel's mean spend on its active days.
HALF_SATURATIONS = 2.0 ** np.arange(-2, 4)

# Every Nth day is held out of a second fit, which measures out-of-sample error.
HOLDOUT_INTERVAL = 5

# Sales more than this many median absolute deviations from the fit are clipped as outliers.
_OUTLIER_THRESHOLD = 5
_OUTLIER_PASSES = 2

# Added to the diagonal of the normal equations to keep them solvable when channels are identical.
_JITTER = 1e-8

_SCHEMA = """
    status string, day_count bigint, channel string, r_squared double, holdout_error double,
    decay double, half_saturation double, ceiling double, usual_spend double
"""


def saturation_response_curves(
    spark: SparkSession, data_dir: str, steps: int = 20
) -> DataFrame:
    """Evaluate each channel's curve at ``steps`` + 1 spend levels from 0 to twice its usual spend.

    ``added_sales`` is the incremental daily sales at a constant ``daily_spend``, and
    ``marginal_return`` is its derivative with respect to spend. ``r_squared`` is computed on actual
    sales, including outliers. ``holdout_error`` is the median absolute error on holdout days,
    relative to a baseline model without media; a curve is unreliable unless this is below 1.

    An advertiser that cannot be fitted has one row, with the reason in ``status``:
    ``too_few_days`` (under 30 with sales), ``flat_sales`` or ``no_varying_channel``.
    """
    spend = col("daily_spend")
    half_saturation = col("half_saturation")
    ceiling = col("ceiling")
    step_indices = when(col("status") == "fitted", sequence(lit(0), lit(steps)))
    return (
        fit_saturation(load_costs_and_sales(spark, data_dir))
        .withColumn("step", explode_outer(step_indices))
        .withColumn("daily_spend", col("usual_spend") * 2 * col("step") / steps)
        .withColumn("added_sales", ceiling * spend / (spend + half_saturation))
        .withColumn(
            "marginal_return",
            ceiling * half_saturation / (spend + half_saturation) ** 2,
        )
    )


def fit_saturation(days: DataFrame) -> DataFrame:
    """Fit curve parameters per advertiser and channel from rows as in ``load_costs_and_sales``."""
    return per_advertiser(days, _fit_advertiser, _SCHEMA)


def _fit_advertiser(days: DailyColumns) -> Iterator[tuple]:
    has_sales = ~np.isnan(days["sales"])
    y, day = days["sales"][has_sales], days["day"]
    costs = stack_columns(days, CHANNELS)
    varying_channels = np.flatnonzero(has_variance(costs[has_sales]))
    skip_conditions = {
        "too_few_days": len(y) < MIN_ROWS,
        "flat_sales": not has_variance(y),
        "no_varying_channel": not len(varying_channels),
    }
    if reason := next(filter(skip_conditions.get, skip_conditions), None):
        yield reason, len(y), *[None] * 7
        return
    costs = costs[:, varying_channels]
    usual_spend = costs.sum(axis=0) / (costs > 0).sum(axis=0)
    half_saturations = usual_spend[:, None] * HALF_SATURATIONS
    normalized_adstock = (adstock(day, costs, DECAYS) * (1 - DECAYS))[
        has_sales, :, :, None
    ]
    curves = normalized_adstock / (normalized_adstock + half_saturations[:, None, :])
    controls = np.column_stack([day - day.mean(), day[:, None] % 7 == np.arange(7)])[
        has_sales
    ]

    selected, ceilings, fitted = _fit_curves(y, controls, curves, np.ones(len(y), bool))
    r_squared = 1 - np.mean((y - fitted) ** 2) / y.var()
    is_holdout = np.arange(1, len(y) + 1) % HOLDOUT_INTERVAL == 0
    model_error, baseline_error = (
        np.median(
            np.abs(y - _fit_curves(y, controls, media, ~is_holdout)[2])[is_holdout]
        )
        for media in (curves, np.zeros_like(curves[:, :1]))
    )
    metrics = r_squared, model_error / baseline_error if baseline_error else np.nan
    for column, ceiling in zip(selected, ceilings):
        channel_idx, decay_idx, saturation_idx = np.unravel_index(
            column, curves.shape[1:]
        )
        params = (
            DECAYS[decay_idx],
            half_saturations[channel_idx, saturation_idx],
            ceiling,
            usual_spend[channel_idx],
        )
        yield "fitted", len(y), CHANNELS[
            varying_channels[channel_idx]
        ], *metrics, *params


def _fit_curves(
    sales: np.ndarray, controls: np.ndarray, curves: np.ndarray, is_train: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit on training days; return the selected curves, their ceilings and predictions for all days."""
    y = sales[is_train]
    candidates = curves.reshape(len(sales), -1)
    features = residualize(candidates[is_train], controls[is_train])
    gram = features.T @ features + _JITTER * np.eye(features.shape[1])
    fitted = np.full(len(sales), np.median(y))
    for _ in range(_OUTLIER_PASSES):
        max_deviation = (
            _OUTLIER_THRESHOLD * np.median(np.abs(y - fitted[is_train])) or np.inf
        )
        y_clipped = np.clip(
            y, fitted[is_train] - max_deviation, fitted[is_train] + max_deviation
        )
        target = residualize(y_clipped, controls[is_train])
        selected, ceilings = _select_best_shapes(
            gram, features.T @ target, curves.shape[1]
        )
        media_effect = candidates[:, selected] @ ceilings
        fitted = (
            media_effect
            + controls
            @ np.linalg.lstsq(controls[is_train], y_clipped - media_effect[is_train])[0]
        )
    return selected, ceilings, fitted


def _select_best_shapes(
    gram: np.ndarray, moments: np.ndarray, channel_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select one curve and ceiling per channel, given the normal equations of all candidates.

    Uses greedy coordinate search. For each channel in turn, the curve that best explains the other
    channels' residuals is accepted if a non-negative refit of all ceilings improves the fit. Every
    accepted swap is a strict improvement and the candidates are finite, so the search terminates.
    """
    blocks = np.arange(len(moments)).reshape(channel_count, -1)

    def refit(columns: np.ndarray) -> tuple[np.ndarray, float]:
        solution = solve_nonnegative_least_squares(
            gram[np.ix_(columns, columns)], moments[columns]
        )
        return solution, solution @ moments[columns]

    selected = blocks[:, len(HALF_SATURATIONS) // 2]
    ceilings, explained = refit(selected)
    prev_explained = -np.inf
    while explained > prev_explained:
        prev_explained = explained
        for channel, block in enumerate(blocks):
            other_active = selected[
                (ceilings > 0) & (np.arange(channel_count) != channel)
            ]
            cross_gram = gram[np.ix_(other_active, block)]
            projection = np.linalg.solve(
                gram[np.ix_(other_active, other_active)], cross_gram
            )
            residual_ss = np.maximum(
                gram[block, block] - (cross_gram * projection).sum(axis=0), _JITTER
            )
            scores = (moments[block] - moments[other_active] @ projection) / np.sqrt(
                residual_ss
            )
            if block[scores.argmax()] == selected[channel]:
                continue
            trial = np.where(
                np.arange(channel_count) == channel, block[scores.argmax()], selected
            )
            trial_ceilings, trial_explained = refit(trial)
            if trial_explained > explained:
                selected = trial
                ceilings = trial_ceilings
                explained = trial_explained
    return selected, ceilings
