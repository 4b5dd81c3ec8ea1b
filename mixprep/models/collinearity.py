"""Detect and prune collinear channels using variance inflation factors (VIFs)."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mixprep.functions.numbers import finite_or_null
from mixprep.models.algebra import fit_least_squares
from mixprep.models.design import (
    CHANNEL_TERMS,
    MIN_ROWS,
    DailyColumns,
    build_design,
    load_model_rows,
    per_advertiser,
    select_regression_inputs,
)

# VIFs within this relative tolerance of the maximum are treated as ties.
_TIE_TOLERANCE = 1e-9


def variance_inflation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VIF of each regressor per advertiser.

    A regressor almost entirely explained by the others is flagged ``collinear``, with a null VIF.
    """
    rows = select_regression_inputs(load_model_rows(spark, data_dir))
    vifs = per_advertiser(rows, _compute_vifs, "term string, vif double")
    vif = finite_or_null(col("vif"))
    return vifs.withColumns({"vif": vif, "collinear": vif.isNull()})


def prune_collinear_channels(
    spark: SparkSession, data_dir: str, max_vif: float = 5
) -> DataFrame:
    """Iteratively drop each advertiser's highest-VIF channel until none exceeds ``max_vif``.

    ``dropped_round`` is the iteration in which a channel was dropped, or null if it was retained.
    ``vif`` is the channel's last computed VIF.
    """
    rows = select_regression_inputs(load_model_rows(spark, data_dir))
    schema = "term string, dropped_round int, vif double"
    pruned = per_advertiser(rows, partial(_prune_by_vif, max_vif=max_vif), schema)
    return pruned.withColumn("vif", finite_or_null(col("vif")))


def _compute_vifs(days: DailyColumns) -> Iterator[tuple]:
    terms, x, y = build_design(days)
    if len(y) >= MIN_ROWS:
        yield from zip(terms, fit_least_squares(x, y).inflation)


def _prune_by_vif(days: DailyColumns, max_vif: float) -> Iterator[tuple]:
    terms, x, y = build_design(days)
    if len(y) < MIN_ROWS:
        return
    for iteration in count(1):
        term_vifs = zip(terms, fit_least_squares(x, y).inflation)
        channel_vifs = {term: vif for term, vif in term_vifs if term in CHANNEL_TERMS}
        highest_vif = max(channel_vifs.values(), default=0)
        if highest_vif <= max_vif:
            yield from ((term, None, vif) for term, vif in channel_vifs.items())
            return
        *_, dropped_term = (
            term
            for term, vif in channel_vifs.items()
            if vif >= highest_vif * (1 - _TIE_TOLERANCE)
        )
        yield dropped_term, iteration, channel_vifs[dropped_term]
        x = np.delete(x, terms.index(dropped_term), axis=1)
        terms.remove(dropped_term)
