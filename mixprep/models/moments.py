"""Fixed-size summary statistics per advertiser, used by cross-advertiser models."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from mixprep.models.design import (
    DailyColumns,
    stack_columns,
    per_advertiser,
    has_variance,
)
from mixprep.vocabulary import ADVERTISER_KEY


def compute_within_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each advertiser's ``row_count`` and flattened cross ``products`` of centred columns.

    A column that is constant or null for an advertiser has products of exactly 0.
    """

    def compute_moments(days: DailyColumns) -> Iterator[tuple]:
        values = stack_columns(days, columns)
        deviations = np.where(has_variance(values), values - values.mean(axis=0), 0.0)
        yield len(values), (deviations.T @ deviations).ravel()

    input_df = df.select(*ADVERTISER_KEY, "date", *columns)
    return per_advertiser(
        input_df, compute_moments, "row_count bigint, products array<double>"
    )


def sum_vectors(df: DataFrame) -> DataFrame:
    """Return one row with the element-wise sum of the equal-length arrays in ``figures``."""
    sums_df = (
        df.select(posexplode("figures")).groupBy("pos").agg(F.sum("col").alias("sum"))
    )
    return sums_df.agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("figures")
    )
