"""Ridge and non-negative mix regressions, which trade some fit for plausible channel effects."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from mixprep.models.algebra import (
    fit_least_squares,
    solve_nonnegative_least_squares,
    residualize,
)
from mixprep.models.design import (
    INTERCEPT,
    MIN_ROWS,
    DailyColumns,
    build_design,
    load_model_rows,
    per_advertiser,
    select_regression_inputs,
    has_variance,
)
from mixprep.models.regression import try_fit_least_squares

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
TRAINING_PERCENT = 80

# Validation errors within this relative tolerance of the minimum are treated as ties.
_TIE_TOLERANCE = 1e-9


def ridge_mix_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression per advertiser to stabilise the effects of collinear channels.

    The penalty applies to standardised regressors and is selected on a chronological
    train/validation split, with ties going to the larger penalty. The model is then refitted on
    all days.
    """
    rows = select_regression_inputs(load_model_rows(spark, data_dir))
    return per_advertiser(
        rows, _fit_ridge, "term string, penalty double, coefficient double"
    )


def nonnegative_mix_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model per advertiser with non-negative channel coefficients."""
    rows = select_regression_inputs(load_model_rows(spark, data_dir))
    return per_advertiser(rows, _fit_nonnegative, "term string, coefficient double")


def _fit_ridge(days: DailyColumns) -> Iterator[tuple]:
    terms, x, y = build_design(days)
    if len(y) < MIN_ROWS or not has_variance(y):
        return
    scale = x.std(axis=0)

    def fit(row_count: int, penalty: float) -> tuple[float, np.ndarray]:
        x_mean = x[:row_count].mean(axis=0)
        y_mean = y[:row_count].mean()
        z = (x[:row_count] - x_mean) / scale
        penalised_gram = z.T @ z + row_count * penalty * np.eye(len(terms))
        slopes = np.linalg.solve(penalised_gram, z.T @ (y[:row_count] - y_mean)) / scale
        return y_mean - x_mean @ slopes, slopes

    def validation_mse(penalty: float) -> float:
        train_size = len(y) * TRAINING_PERCENT // 100
        intercept, slopes = fit(train_size, penalty)
        return np.mean((y[train_size:] - intercept - x[train_size:] @ slopes) ** 2)

    errors = {penalty: validation_mse(penalty) for penalty in PENALTIES}
    best_penalty = max(
        p for p in PENALTIES if errors[p] <= min(errors.values()) * (1 + _TIE_TOLERANCE)
    )
    for term, coefficient in zip(
        [INTERCEPT, *terms], np.append(*fit(len(y), best_penalty))
    ):
        yield term, best_penalty, coefficient


def _fit_nonnegative(days: DailyColumns) -> Iterator[tuple]:
    design = build_design(days)
    _, fit = try_fit_least_squares(design.x, design.y)
    if fit is None:
        return
    media = design.x[:, design.is_channel]
    calendar = design.x[:, ~design.is_channel]
    media_resid = residualize(media, calendar)
    effects = solve_nonnegative_least_squares(
        media_resid.T @ media_resid, media_resid.T @ (design.y - design.y.mean())
    )
    intercept, *calendar_slopes = fit_least_squares(
        calendar, design.y - media @ effects
    ).coefficients
    yield from zip([INTERCEPT, *design.terms], [intercept, *calendar_slopes, *effects])
