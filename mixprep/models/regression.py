"""The marketing-mix regression: one log-log model of sales per advertiser."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from mixprep.models.algebra import LeastSquaresFit, fit_least_squares, two_sided_p_value
from mixprep.models.design import (
    INTERCEPT,
    MIN_ROWS,
    DailyColumns,
    build_design,
    is_model_row,
    per_advertiser,
    select_regression_inputs,
    has_variance,
)
from mixprep.plans.matrices.from_feeds import build_feed_matrix
from mixprep.session import materialize, new_work_folder
from mixprep.sources.published import publish_table
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY

FITTED = "fitted"

# Below this residual sum of squares, a fit is exact and its residuals are only rounding error.
_EXACT_FIT_TOLERANCE = 1e-18

_MODEL_SCHEMA = """
    status string, row_count bigint, r_squared double, adjusted_r_squared double,
    residual_std_error double, durbin_watson double,
    term array<string>, coefficient array<double>, std_error array<double>, p_value array<double>
"""
_TERM_COLUMNS = ("term", "coefficient", "std_error", "p_value")


def try_fit_least_squares(
    x: np.ndarray, y: np.ndarray
) -> tuple[str, LeastSquaresFit | None]:
    """Return ``("fitted", fit)``, or ``(reason, None)`` if the model cannot be fitted."""
    if len(y) < MIN_ROWS:
        return "too_few_rows", None
    if not has_variance(y):
        return "flat_kpi", None
    fit = fit_least_squares(x, y)
    return (FITTED, fit) if np.isfinite(fit.inflation).all() else ("collinear", None)


def fit_models(matrix_df: DataFrame) -> DataFrame:
    """Fit a dense matrix, returning one row per advertiser with status, fit statistics and terms."""
    input_df = select_regression_inputs(matrix_df, is_model_row().alias("usable"))
    return per_advertiser(input_df, _fit_model, _MODEL_SCHEMA)


def extract_coefficients(models_df: DataFrame) -> DataFrame:
    """Explode the output of ``fit_models`` into one row per fitted advertiser and term."""
    return models_df.select(*ADVERTISER_KEY, inline(arrays_zip(*_TERM_COLUMNS)))


def save_models(matrix_df: DataFrame, output: str) -> DataFrame:
    """Fit and save the models for a dense matrix, and return the coefficients read from storage.

    Overwrites ``<output>/coefficients``. Unfitted advertisers are listed in ``<output>/not_fitted``.
    """
    models_df = materialize(fit_models(matrix_df))
    not_fitted_df = models_df.filter(col("status") != FITTED)
    reasons_df = not_fitted_df.select(
        *ADVERTISER_KEY, col("status").alias("reason"), "row_count"
    )
    publish_table(reasons_df, f"{output}/not_fitted")
    return publish_table(extract_coefficients(models_df), f"{output}/coefficients")


def mix_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress log sales on trend, weekdays and log channel costs, and save the models.

    A channel's coefficient is its elasticity. Each term has a standard error and a p-value.
    """
    matrix_df = build_feed_matrix(read_feeds(spark, data_dir))
    return save_models(matrix_df, output or new_work_folder(spark, "mix-models"))


def mix_regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's fit status, goodness of fit and residual diagnostics.

    A Durbin-Watson statistic well below 2 means that the residuals are positively autocorrelated
    and the classical standard errors are too small.
    """
    return fit_models(build_feed_matrix(read_feeds(spark, data_dir))).drop(
        *_TERM_COLUMNS
    )


def _fit_model(days: DailyColumns) -> Iterator[tuple]:
    terms, x, y = build_design(days, days["usable"])
    status, fit = try_fit_least_squares(x, y)
    if fit is None:
        yield status, len(y), *[np.nan] * 4, *[None] * len(_TERM_COLUMNS)
        return
    rss = fit.squared_error
    unexplained_ratio = rss / ((y - y.mean()) ** 2).sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        t_values = fit.coefficients / fit.std_errors
    yield (
        status,
        len(y),
        1 - unexplained_ratio,
        1 - unexplained_ratio * (len(y) - 1) / fit.freedom,
        np.sqrt(rss / fit.freedom),
        (
            (np.diff(fit.residuals) ** 2).sum() / rss
            if rss >= _EXACT_FIT_TOLERANCE
            else np.nan
        ),
        [INTERCEPT, *terms],
        fit.coefficients,
        fit.std_errors,
        [two_sided_p_value(t, fit.freedom) for t in t_values.tolist()],
    )
