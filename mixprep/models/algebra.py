"""Numerical routines used by the models that NumPy does not provide."""

import math
from itertools import count, product
from typing import NamedTuple

import numpy as np

# A regressor is collinear if the others explain it with an R-squared above 0.999999.
MAX_VIF = 1e6

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12

# Lower bound on singular values. Linearly dependent columns then get a very large VIF, without
# floating-point noise affecting the VIFs of the other columns.
_SINGULAR_VALUE_FLOOR = 1e-10


class LeastSquaresFit(NamedTuple):
    """An OLS fit. The intercept is the first coefficient and has no entry in ``inflation``."""

    coefficients: np.ndarray
    unit_variances: np.ndarray
    inflation: np.ndarray
    residuals: np.ndarray

    @property
    def freedom(self) -> int:
        return len(self.residuals) - len(self.coefficients)

    @property
    def squared_error(self) -> float:
        return float(self.residuals @ self.residuals)

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(self.unit_variances * self.squared_error / self.freedom)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.coefficients[0] + x @ self.coefficients[1:]


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> LeastSquaresFit:
    """Regress ``y`` on an intercept and ``x``, which needs non-constant columns, fewer than its rows.

    A single SVD of the standardised columns gives both the fit and the variance inflation factors
    (VIFs). The VIFs remain valid if ``x`` is rank-deficient; collinear columns get an infinite VIF.
    """
    mean = x.mean(axis=0)
    centered = x - mean
    scale = np.linalg.norm(centered, axis=0)
    u, singular_values, vt = np.linalg.svd(centered / scale, full_matrices=False)
    inv_gram_root = vt.T / np.maximum(singular_values, _SINGULAR_VALUE_FLOOR)
    vifs = np.maximum((inv_gram_root**2).sum(axis=1), 1.0)
    slopes = inv_gram_root @ (u.T @ (y - y.mean())) / scale
    intercept_variance = 1 / len(y) + ((inv_gram_root.T @ (mean / scale)) ** 2).sum()
    return LeastSquaresFit(
        coefficients=np.append(y.mean() - mean @ slopes, slopes),
        unit_variances=np.append(intercept_variance, vifs / scale**2),
        inflation=np.where(vifs > MAX_VIF, np.inf, vifs),
        residuals=y - y.mean() - centered @ slopes,
    )


def residualize(values: np.ndarray, controls: np.ndarray) -> np.ndarray:
    """Return the residuals from regressing ``values`` on an intercept and ``controls``."""
    basis = np.column_stack([np.ones(len(controls)), controls - controls.mean(axis=0)])
    return values - basis @ (np.linalg.pinv(basis, rtol=1e-12) @ values)


def solve_nonnegative_least_squares(
    gram: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Return the non-negative least-squares coefficients, given ``x'x`` and ``x'y``.

    There are at most eight channels, so all active sets (coefficients fixed at 0) are enumerated
    and solved in one batch. The best feasible solution is the exact optimum.
    """
    num_terms = len(moments)
    is_free = np.array(list(product([False, True], repeat=num_terms)), dtype=bool)
    systems = np.where(
        is_free[:, :, None] & is_free[:, None, :], gram, np.eye(num_terms)
    )
    solutions = np.linalg.solve(systems, (is_free * moments)[:, :, None])[:, :, 0]
    explained_ss = np.where((solutions >= 0).all(axis=1), solutions @ moments, -np.inf)
    best_idx = explained_ss.argmax()
    return np.where(is_free[best_idx], solutions[best_idx], 0.0)


def two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom."""
    if not math.isfinite(t):
        return math.nan if math.isnan(t) else 0.0
    x_central = t * t / (dof + t * t)
    x_tail = dof / (dof + t * t)
    # The two series are equivalent. The first converges quickly near 0; the second is more
    # accurate in the tail.
    if abs(t) < 3:
        return 1 - _regularised_incomplete_beta(x_central, 0.5, dof / 2)
    p = _regularised_incomplete_beta(x_tail, dof / 2, 0.5)
    return p if p >= MIN_P_VALUE else 0.0


def _regularised_incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by its positive series (DLMF 8.17.8)."""
    if x == 0:
        return 0.0
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    term = series = 1.0
    for n in count():
        term *= x * (a + b + n) / (a + 1 + n)
        series += term
        if term < 1e-17 * series:
            break
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * series / a


def adstock(
    day_numbers: np.ndarray, costs: np.ndarray, decays: np.ndarray
) -> np.ndarray:
    """Compute the adstock of each ``costs`` column per decay rate, indexed by (row, column, decay).

    ``day_numbers`` gives each row's calendar day, so decay also applies across missing days.
    """
    adstocked = np.repeat(costs[:, :, None], len(decays), axis=2)
    retention = decays ** np.diff(day_numbers)[:, None]
    for row in range(1, len(day_numbers)):
        adstocked[row] += retention[row - 1] * adstocked[row - 1]
    return adstocked
