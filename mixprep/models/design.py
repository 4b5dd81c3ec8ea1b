"""Shared model inputs, design matrix helpers and per-advertiser model fitting."""

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mixprep.plans.matrices.from_feeds import build_feed_matrix
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, CHANNELS, WEEKDAYS

INTERCEPT = "intercept"
CHANNEL_TERMS = tuple(f"{name}_log" for name in CHANNELS)
REGRESSORS = ("day_num_increment", *WEEKDAYS, *CHANNEL_TERMS)

# Minimum number of rows required to fit a per-advertiser model.
MIN_ROWS = 30

# Pickle the fitting functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# One advertiser's daily rows in date order, as a mapping of column name to array.
DailyColumns = Mapping[str, np.ndarray]


class Design(NamedTuple):
    """A design matrix ``x`` of non-constant regressors and the log-transformed KPI ``y``."""

    terms: list[str]
    x: np.ndarray
    y: np.ndarray

    @property
    def is_channel(self) -> np.ndarray:
        return np.isin(self.terms, CHANNEL_TERMS)

    def varying(self, rows: np.ndarray | slice = slice(None)) -> "Design":
        """Return the design without the regressors that are null or constant on ``rows``."""
        is_varying = has_variance(self.x[rows])
        return Design(
            list(compress(self.terms, is_varying)), self.x[:, is_varying], self.y
        )


def build_design(days: DailyColumns, rows: np.ndarray | slice = slice(None)) -> Design:
    """Build one advertiser's design from the subset of ``days`` selected by ``rows``."""
    x = stack_columns(days, REGRESSORS)
    y = days["kpi_log"]
    return Design(list(REGRESSORS), x[rows], y[rows]).varying()


def stack_columns(days: DailyColumns, names: Sequence[str]) -> np.ndarray:
    """Stack the named columns into a float matrix."""
    return np.column_stack([days[name] for name in names]).astype(float)


def has_variance(values: np.ndarray) -> np.ndarray:
    """Return whether a vector, or each column of a matrix, is non-constant and has no NaN."""
    return values.min(axis=0, initial=np.inf) < values.max(axis=0, initial=-np.inf)


def is_model_row() -> Column:
    """Return a predicate for dense-matrix spine rows with positive sales and no negative channel."""
    min_channel_value = least(*(f"{name}_raw" for name in CHANNELS))
    return (
        (col("day_num_increment") > 0) & (col("kpi_raw") > 0) & (min_channel_value >= 0)
    )


def load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of the standard matrix that are valid for a log-log model."""
    return build_feed_matrix(read_feeds(spark, data_dir)).where(is_model_row())


def select_regression_inputs(matrix: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the columns required by ``build_design``, plus any ``extra_cols``."""
    return matrix.select(*ADVERTISER_KEY, "date", *REGRESSORS, "kpi_log", *extra_cols)


def per_advertiser(
    days: DataFrame,
    fit: Callable[[DailyColumns], Iterable[tuple]],
    schema: str,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``fit`` to each advertiser's rows and return the yielded tuples with ``schema``.

    Each group has a bounded number of rows per ``date``, regardless of the number of underlying
    airings. If an advertiser could exceed that, pass additional grouping columns in ``apart_by``.
    ``fit`` receives the rows in date order, with ``date`` replaced by ``day`` (days since the Unix
    epoch). Null doubles are passed as NaN, and NaN results are converted to null.
    """
    result_schema = StructType.fromDDL(f"advertiser_id bigint, {schema}")
    arrow_schema = to_arrow_schema(result_schema)

    def fit_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return build_result_table(
            key[:1], fit(to_daily_columns(rows, "day")), arrow_schema
        )

    with_epoch_day = days.withColumn("day", unix_date("date")).drop("date")
    return with_epoch_day.groupBy(*ADVERTISER_KEY, *apart_by).applyInArrow(
        fit_group, result_schema
    )


def to_daily_columns(rows: pa.Table, sort_col: str) -> DailyColumns:
    """Convert a group's rows to NumPy columns sorted by ``sort_col``."""
    sort_indices = np.argsort(rows[sort_col].to_numpy())
    return {name: rows[name].to_numpy()[sort_indices] for name in rows.column_names}


def build_result_table(
    key: tuple[pa.Scalar, ...], results: Iterable[tuple], schema: pa.Schema
) -> pa.Table:
    """Build an Arrow table from a group's results, prefixing each row with the group key."""
    rows = [(*(part.as_py() for part in key), *result) for result in results]
    columns = [
        pa.array([row[index] for row in rows], field.type, from_pandas=True)
        for index, field in enumerate(schema)
    ]
    return pa.Table.from_arrays(columns, schema=schema)
