"""A hierarchical Bayesian model with partial pooling across advertisers.

Each advertiser has its own intercept, noise variance and slopes. Every slope has a normal prior
shared by all advertisers, whose mean and variance are estimated from the data (empirical Bayes).
A long, low-noise series stays close to its unpooled estimate. A short or collinear one is shrunk
towards the market mean and gets a correspondingly wider interval.

Each advertiser's data is reduced once to a small matrix of sufficient statistics. Every iteration
is then a single Spark pass over these summaries that returns a few hundred sums.
"""

from collections.abc import Iterator
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date

from mixprep.models.design import CHANNEL_TERMS, load_model_rows
from mixprep.models.moments import sum_vectors, compute_within_moments
from mixprep.session import materialize
from mixprep.vocabulary import CHANNELS, WEEKDAYS

TERMS = ("years", *WEEKDAYS, *CHANNEL_TERMS)

# Weak priors, each worth about one observation, that stabilise the fit with very few advertisers:
# the SDs of the shared means around 0, the slopes around those means, and the noise in log sales.
_MEAN_PRIOR_SD = 1.0
_SLOPE_PRIOR_SD = np.array([0.01 if term in CHANNEL_TERMS else 0.1 for term in TERMS])
_NOISE_PRIOR_SD = 0.2

MAX_ITERATIONS = 200
_NOISE_UPDATES = 5

# The fit converges when every shared mean and SD changes by less than this fraction of the SD.
_TOLERANCE = 0.02

_SCHEMA = """
    advertiser_id bigint, channel string, row_count bigint, effect double, std_dev double,
    market_effect double, own_weight double
"""


class MarketPrior(NamedTuple):
    """The shared prior on the slopes, with the covariance of its mean and a convergence flag."""

    mean: np.ndarray
    variance: np.ndarray
    mean_covariance: np.ndarray
    converged: bool = False


def hierarchical_mix_model(
    spark: SparkSession, data_dir: str, mass: float = 0.9
) -> DataFrame:
    """Estimate elasticities per advertiser and channel, with credible intervals covering ``mass``.

    ``own_weight`` is the weight of the advertiser's own data in the estimate. It is 0 for a
    channel with constant spend, where the estimate equals ``market_effect``.
    ``converged`` is false if the shared prior did not converge within ``MAX_ITERATIONS``.
    """
    return fit_hierarchical_model(load_model_rows(spark, data_dir), mass)


def fit_hierarchical_model(
    rows: DataFrame, mass: float = 0.9, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit the model described in ``hierarchical_mix_model`` to the given model rows."""
    with_trend = rows.withColumn("years", unix_date("date") / 365.25)
    summaries = materialize(compute_within_moments(with_trend, [*TERMS, "kpi_log"]))
    market = fit_market_prior(summaries, max_passes)
    effects = summaries.mapInPandas(partial(_compute_effects, market=market), _SCHEMA)
    half_width = NormalDist().inv_cdf((1 + mass) / 2) * col("std_dev")
    bounds = {
        "lower_bound": col("effect") - half_width,
        "upper_bound": col("effect") + half_width,
    }
    return effects.withColumns({**bounds, "converged": lit(market.converged)})


def fit_market_prior(
    summaries: DataFrame, max_passes: int = MAX_ITERATIONS
) -> MarketPrior:
    """Fit the shared prior by alternately updating its mean and its variances.

    The mean is updated by generalised least squares. The variances use MacKay's evidence update,
    which needs far fewer iterations than plain EM.
    """
    num_terms = len(TERMS)
    market = MarketPrior(
        np.zeros(num_terms), _SLOPE_PRIOR_SD**2, np.eye(num_terms) * _MEAN_PRIOR_SD**2
    )
    for _ in range(max_passes):
        evidence = summaries.mapInPandas(
            partial(_compute_evidence_stats, market=market), "figures array<double>"
        )
        sums = np.array(sum_vectors(evidence).first().figures).reshape(-1, num_terms)
        if not sums.size:
            return market
        (gradient, squared_deviations, effective_dof), information = sums[:3], sums[3:]
        covariance = np.linalg.inv(information + np.eye(num_terms) / _MEAN_PRIOR_SD**2)
        step = covariance @ (gradient - market.mean / _MEAN_PRIOR_SD**2)
        variance = (squared_deviations + _SLOPE_PRIOR_SD**2) / (effective_dof + 1)
        change = np.maximum(
            np.abs(step), np.abs(np.sqrt(variance) - np.sqrt(market.variance))
        )
        market = MarketPrior(market.mean + step, variance, covariance)
        if (change < _TOLERANCE * np.sqrt(variance)).all():
            return market._replace(converged=True)
    return market


def _compute_posteriors(
    batch: pd.DataFrame, market: MarketPrior
) -> tuple[np.ndarray, np.ndarray]:
    """Return each advertiser's posterior deviation from the shared mean, and its covariance."""
    cross_products = np.stack(batch["products"]).reshape(len(batch), len(TERMS) + 1, -1)
    gram = cross_products[:, :-1, :-1]
    moments = cross_products[:, :-1, -1]
    residual_moments = moments - gram @ market.mean
    noise_variance = np.full(len(batch), _NOISE_PRIOR_SD**2)
    for _ in range(_NOISE_UPDATES):
        covariance = np.linalg.inv(
            gram / noise_variance[:, None, None] + np.diag(1 / market.variance)
        )
        deviation = np.einsum(
            "aij,aj->ai", covariance, residual_moments / noise_variance[:, None]
        )
        augmented_slopes = np.column_stack(
            [market.mean + deviation, np.full(len(batch), -1.0)]
        )
        sse = np.einsum(
            "ai,aij,aj->a", augmented_slopes, cross_products, augmented_slopes
        )
        dof = (
            batch["row_count"].to_numpy()
            - 1
            - _compute_own_weight(covariance, market).sum(axis=1)
        )
        noise_variance = (np.maximum(sse, 0) + _NOISE_PRIOR_SD**2) / (
            np.maximum(dof, 0) + 1
        )
    return deviation, covariance


def _compute_own_weight(covariance: np.ndarray, market: MarketPrior) -> np.ndarray:
    return np.clip(1 - np.einsum("aii->ai", covariance) / market.variance, 0, 1)


def _compute_evidence_stats(
    batches: Iterator[pd.DataFrame], market: MarketPrior
) -> Iterator[pd.DataFrame]:
    precision = np.diag(1 / market.variance)
    for batch in batches:
        deviation, covariance = _compute_posteriors(batch, market)
        advertiser_stats = (
            deviation / market.variance,
            deviation**2,
            _compute_own_weight(covariance, market),
            precision - precision @ covariance @ precision,
        )
        sums = np.concatenate([stat.sum(axis=0).ravel() for stat in advertiser_stats])
        yield pd.DataFrame({"figures": [sums]})


def _compute_effects(
    batches: Iterator[pd.DataFrame], market: MarketPrior
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        deviation, covariance = _compute_posteriors(batch, market)
        # Propagate the shared mean's uncertainty according to how strongly each estimate is shrunk.
        shrinkage = covariance / market.variance
        propagated_variance = np.einsum(
            "aij,jk,aik->ai", shrinkage, market.mean_covariance, shrinkage
        )
        std_dev = np.sqrt(np.einsum("aii->ai", covariance) + propagated_variance)
        own_weight = _compute_own_weight(covariance, market)
        for channel in CHANNELS:
            term_idx = TERMS.index(f"{channel}_log")
            yield pd.DataFrame(
                {
                    "advertiser_id": batch["advertiser_id"],
                    "channel": channel,
                    "row_count": batch["row_count"],
                    "effect": market.mean[term_idx] + deviation[:, term_idx],
                    "std_dev": std_dev[:, term_idx],
                    "market_effect": market.mean[term_idx],
                    "own_weight": own_weight[:, term_idx],
                }
            )
