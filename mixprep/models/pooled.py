"""Pooled regression across all advertisers, as a benchmark for those with little history."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit

from mixprep.models.design import CHANNEL_TERMS, load_model_rows
from mixprep.models.moments import sum_vectors, compute_within_moments
from mixprep.vocabulary import WEEKDAYS

TERMS = (*WEEKDAYS, *CHANNEL_TERMS)

# Slopes are not unique if the regressors' correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-11


def pooled_mix_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared weekday and channel effects, with a fixed effect per advertiser.

    Centring within each advertiser removes its intercept. The normal equations then need only the
    summed cross products, a small matrix whose size is independent of the number of advertisers.
    Returns no rows if the slopes are not unique.
    """
    moments_df = compute_within_moments(
        load_model_rows(spark, data_dir), [*TERMS, "kpi_log"]
    )
    counts = array(col("row_count"), lit(1)).cast("array<double>")
    totals_df = sum_vectors(
        moments_df.select(concat(counts, "products").alias("figures"))
    )
    schema = (
        "term string, coefficient double, row_count bigint, advertiser_count bigint"
    )
    return totals_df.mapInPandas(_solve_normal_equations, schema)


def _solve_normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for totals in (row for batch in batches for row in batch["figures"] if len(row)):
        cross_products = totals[2:].reshape(len(TERMS) + 1, -1)
        varying_idx = np.flatnonzero(np.diag(cross_products)[:-1] > 0)
        scale = np.sqrt(cross_products[varying_idx, varying_idx])
        correlations = cross_products[np.ix_(varying_idx, varying_idx)] / np.outer(
            scale, scale
        )
        if (
            len(varying_idx)
            and np.linalg.eigvalsh(correlations)[0] > _SINGULARITY_TOLERANCE
        ):
            slopes = (
                np.linalg.solve(correlations, cross_products[varying_idx, -1] / scale)
                / scale
            )
            yield pd.DataFrame(
                {
                    "term": np.array(TERMS)[varying_idx],
                    "coefficient": slopes,
                    "row_count": int(totals[0]),
                    "advertiser_count": int(totals[1]),
                }
            )
