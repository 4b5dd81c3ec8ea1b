"""Estimate the incremental sales per airing for each ad length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    row_number,
    size,
    struct,
    weekday,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mixprep.models.algebra import fit_least_squares
from mixprep.models.design import (
    DailyColumns,
    to_daily_columns,
    build_result_table,
    has_variance,
)
from mixprep.plans.matrices.breakdowns import count_airings_by_length, get_spine_sales
from mixprep.session import materialize
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY

MIN_AIR_DAYS = 10
MIN_DEGREES_OF_FREEDOM = 10

_RESULT_SCHEMA = pa.schema(
    {
        "advertiser_id": pa.int64(),
        "ad_length": pa.int32(),
        "day_count": pa.int64(),
        "sales_per_airing": pa.float64(),
        "std_error": pa.float64(),
    }
)


def ad_length_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each advertiser's daily sales on airings per ad length, with weekday fixed effects.

    An ad length is included if it aired on at least ten days with sales and its count varies.
    Advertisers with constant sales, collinear ad lengths or too few days are skipped.
    """
    feeds = read_feeds(spark, data_dir)
    advertiser_window = Window.partitionBy(*ADVERTISER_KEY)
    airing_counts = materialize(count_airings_by_length(feeds.airings))
    days = materialize(
        get_spine_sales(airing_counts, feeds.kpi)
        .dropna(subset="sales")
        .select(
            *ADVERTISER_KEY,
            "date",
            col("sales").cast("double"),
            weekday("date").alias("weekday"),
            (row_number().over(advertiser_window.orderBy("date")) - 1).alias("row"),
            count("*").over(advertiser_window).alias("day_count"),
        )
    )
    is_constant = expr(
        "size(rows) = day_count AND array_min(counts) = array_max(counts)"
    )
    lengths = (
        airing_counts.dropna(subset="ad_length")
        .join(days, [*ADVERTISER_KEY, "date"])
        .groupBy(*ADVERTISER_KEY, "ad_length", "day_count")
        .agg(collect_list(struct("row", "indvar")).alias("aired"))
        .withColumns({"rows": col("aired.row"), "counts": col("aired.indvar")})
        .where((size("rows") >= MIN_AIR_DAYS) & ~is_constant)
    )
    # Advertisers with at least as many ad lengths as days are underdetermined, so filter out
    # their regressors before the cogroup.
    solvable = (
        lengths.groupBy(*ADVERTISER_KEY, "day_count").count().where("count < day_count")
    )
    regressors = lengths.join(solvable, list(ADVERTISER_KEY), "left_semi").select(
        col("advertiser_id").alias("buyer"), "ad_length", "rows", "counts"
    )
    return (
        days.drop("date")
        .groupBy(col("advertiser_id"))
        .cogroup(regressors.groupBy("buyer"))
        .applyInArrow(_fit_group, from_arrow_schema(_RESULT_SCHEMA))
    )


def _fit_group(
    key: tuple[pa.Scalar, ...], days: pa.Table, lengths: pa.Table
) -> pa.Table:
    estimates = _fit_length_effects(
        to_daily_columns(days, "row"), lengths.sort_by("ad_length").to_pylist()
    )
    return build_result_table(key, estimates, _RESULT_SCHEMA)


def _fit_length_effects(days: DailyColumns, lengths: list[dict]) -> Iterator[tuple]:
    sales = days["sales"]
    weekdays = np.unique(days["weekday"])
    num_lengths = len(lengths)
    if (
        not num_lengths
        or len(sales) - len(weekdays) - num_lengths < MIN_DEGREES_OF_FREEDOM
        or not has_variance(sales)
    ):
        return
    airings = np.zeros((len(sales), num_lengths))
    for col_idx, length in enumerate(lengths):
        airings[length["rows"], col_idx] = length["counts"]
    fit = fit_least_squares(
        np.column_stack([days["weekday"][:, None] == weekdays[1:], airings]), sales
    )
    if np.isfinite(fit.inflation[-num_lengths:]).all():
        for length, slope, std_error in zip(
            lengths, fit.coefficients[-num_lengths:], fit.std_errors[-num_lengths:]
        ):
            yield length["ad_length"], len(sales), slope, std_error
