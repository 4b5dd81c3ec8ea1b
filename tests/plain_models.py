"""Reference models for verifying the Spark jobs, fitted on the matrix computed by DuckDB."""

import math
from functools import cache

import numpy as np

from mixprep.sql_text import load_sql
from mixprep.vocabulary import CHANNELS, WEEKDAYS
from tests.support import query_duckdb

CHANNEL_TERMS = [f"{name}_log" for name in CHANNELS]
REGRESSORS = ["day_num_increment", *WEEKDAYS, *CHANNEL_TERMS]


@cache
def series(data_dir):
    """Map each advertiser id to a pandas DataFrame of its valid model rows, sorted by date."""
    matrix = (
        query_duckdb(data_dir, load_sql("dense_matrix")).to_pandas().sort_values("date")
    )
    raw = matrix.filter(like="_raw").astype(float)
    is_valid = (
        (matrix["day_num_increment"] > 0)
        & (raw["kpi_raw"] > 0)
        & ~(raw < 0).any(axis=1)
    )
    return {
        int(key): pdf[is_valid[pdf.index]]
        for key, pdf in matrix.groupby("advertiser_id")
    }


def get_fitted_series(data_dir):
    """Return the advertiser id, rows and regressors of each series with status ``fitted``."""
    all_series = series(data_dir).items()
    return [
        (key, pdf, select_varying_regressors(pdf))
        for key, pdf in all_series
        if status(pdf) == "fitted"
    ]


def select_varying_regressors(pdf):
    return [term for term in REGRESSORS if pdf[term].nunique() > 1]


def build_design_matrix(pdf, terms):
    return np.column_stack([np.ones(len(pdf)), pdf[terms].to_numpy(float)])


def solve_least_squares(x, y):
    return np.linalg.lstsq(x, np.asarray(y, float), rcond=1e-12)[0]


def coefficients(pdf, terms):
    return solve_least_squares(build_design_matrix(pdf, terms), pdf["kpi_log"])


def std_errors(x, y):
    residuals = y - x @ solve_least_squares(x, y)
    variance = residuals @ residuals / (len(x) - x.shape[1])
    return np.sqrt(variance * (np.linalg.pinv(x) ** 2).sum(axis=1))


def inflation(predictors, target):
    """Compute the variance inflation factor by regressing ``target`` on ``predictors``."""
    tolerance = np.var(
        target - predictors @ solve_least_squares(predictors, target)
    ) / np.var(target)
    return math.inf if 1 - tolerance > 0.999999 else float(1 / tolerance)


def compute_vifs(pdf, terms):
    x = build_design_matrix(pdf, terms)
    return {
        term: inflation(np.delete(x, i, axis=1), x[:, i])
        for i, term in enumerate(terms, 1)
    }


def status(pdf):
    if len(pdf) < 30:
        return "too_few_rows"
    if pdf["kpi_log"].nunique() == 1:
        return "flat_kpi"
    is_collinear = (
        math.inf in compute_vifs(pdf, select_varying_regressors(pdf)).values()
    )
    return "collinear" if is_collinear else "fitted"


@cache
def _get_gauss_legendre_quadrature():
    return np.polynomial.legendre.leggauss(400)


def compute_p_value(t, dof):
    """Compute the two-sided p-value by numerically integrating Student's t density.

    Substituting ``angle = atan(t / sqrt(dof))`` turns the integrand into a power of the cosine.
    """
    nodes, weights = _get_gauss_legendre_quadrature()

    def integrate_tail(angle):
        half_width = (math.pi / 2 - angle) / 2
        return (
            half_width * weights @ np.cos(angle + half_width * (nodes + 1)) ** (dof - 1)
        )

    p = integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)
    return float(p) if p >= 1e-12 else 0.0
