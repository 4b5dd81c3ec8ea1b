"""The regression matrix: one row per series and day with calendar, media, KPI and log columns."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, raise_error, when

from mixprep.functions.airings import category_sums
from mixprep.functions.dates import weekday_indicators
from mixprep.functions.numbers import offset_log, zero_if_null, zero_guarded_log
from mixprep.operators.daily import (
    dated,
    outer_join_daily,
    nullify_non_finite,
    group_by_day,
)
from mixprep.operators.spine import (
    day_index,
    is_lead_in,
    row_index,
    with_active_vehicles,
    with_feed_spine,
    with_spine,
)
from mixprep.settings import MatrixSettings, require_choice
from mixprep.vocabulary import (
    CATEGORIES,
    FEATURES,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    VEHICLES,
)

ACTIVE_FLAGS = tuple(f"{vehicle}_active" for vehicle in VEHICLES)

# Helper columns that ``assemble_matrix`` adds to control the layout of the output files.
LAYOUT_COLUMNS = ("row_index", *ACTIVE_FLAGS)


class FeedOrder(NamedTuple):
    """Names of the columns that define row order in the airing log and the KPI table."""

    airings: str
    kpi: str


def build_matrix(
    airings: DataFrame,
    kpi: DataFrame,
    vehicles: DataFrame,
    settings: MatrixSettings,
    order: FeedOrder | None = None,
) -> DataFrame:
    """Lazily build the matrix for every series, scanning each input once.

    Args:
        airings: One row per airing, with ``airing_date``, both flags, ``placement_type`` and the
            measure columns.
        kpi: One row per series and ``date``, with the column named by ``settings.kpi``.
        vehicles: One row per series and ``date``, with each vehicle's column for the measure.
        settings: The preset, series keys and other matrix options.
        order: Sparse preset only. Starts each series at the KPI row with the same date as its
            first logged airing, and fails if there is none. By default a series starts at its
            earliest airing.

    The schema depends only on the settings: an inactive vehicle's columns are null.
    """
    days = join_matrix_inputs(airings, kpi, vehicles, settings, order)
    return assemble_matrix(days, settings, in_feed_order=order is not None).drop(
        *LAYOUT_COLUMNS
    )


def join_matrix_inputs(
    airings: DataFrame,
    kpi: DataFrame,
    vehicles: DataFrame,
    settings: MatrixSettings,
    order: FeedOrder | None = None,
) -> DataFrame:
    """Join the ``build_matrix`` inputs by day, with one column per channel and a ``kpi`` column."""
    keys = [*settings.by, "date"]
    require_choice(
        "KPI", settings.kpi, [name for name in kpi.columns if name not in keys]
    )
    airing_aggs = [*category_sums(settings.measure, strict_flags=not settings.dense)]
    kpi_columns = [col(f"`{settings.kpi}`").alias("kpi")]
    if order:
        airing_aggs.append(F.min(order.airings).alias("airing_position"))
        kpi_columns.append(col(order.kpi).alias("kpi_position"))
    vehicle_columns = [
        col(settings.vehicle_column(name)).alias(name) for name in VEHICLES
    ]
    return outer_join_daily(
        settings.by,
        airings=group_by_day(nullify_non_finite(airings), settings.by).agg(
            *airing_aggs
        ),
        kpi=dated(nullify_non_finite(kpi.select(*keys, *kpi_columns)), "date"),
        vehicles=dated(
            nullify_non_finite(vehicles.select(*keys, *vehicle_columns)), "date"
        ),
    )


def assemble_matrix(
    days: DataFrame, settings: MatrixSettings, in_feed_order: bool = False
) -> DataFrame:
    """Build matrix rows plus ``LAYOUT_COLUMNS`` from rows in the ``join_matrix_inputs`` schema."""
    if settings.dense and in_feed_order:
        raise ValueError("Only the sparse preset can follow the order of its input")
    days = with_active_vehicles(days, settings.by, settings.active_vehicles)
    if settings.dense:
        row_filter = (
            col("on_spine") | is_lead_in() if settings.keep_lead_in else "on_spine"
        )
        zero_filled = (
            with_spine(days, settings.by)
            .filter(row_filter)
            .select(*_dense_columns(settings))
        )
        matrix = zero_filled.select("*", *offset_logs())
    elif in_feed_order:
        matrix = _filter_to_feed_spine(days, settings).select(
            *_sparse_columns(settings, "kpi_position")
        )
    else:
        spine = with_spine(days, settings.by).filter("on_spine")
        matrix = spine.select(*_sparse_columns(settings, "date"))
    return _widen_money_columns(matrix)


@cache
def offset_logs(features: tuple[str, ...] = FEATURES) -> tuple[Column, ...]:
    """Return a ``_log`` column for each feature, derived from its zero-filled ``_raw`` column."""
    return tuple(
        offset_log(col(f"{name}_raw")).alias(f"{name}_log") for name in features
    )


@cache
def _dense_columns(settings: MatrixSettings) -> tuple[Column, ...]:
    spine_date = when(col("on_spine"), col("date"))
    return (
        *_layout_columns(settings, "date"),
        col("date"),
        day_index(settings.by),
        *(weekday_indicators(spine_date) if settings.day_of_week else []),
        *(zero_if_null(name).alias(f"{name}_raw") for name in CATEGORIES),
        *(
            when(col(f"{name}_active"), zero_if_null(name)).alias(f"{name}_raw")
            for name in VEHICLES
        ),
        zero_if_null("kpi").alias("kpi_raw"),
    )


@cache
def _sparse_columns(settings: MatrixSettings, order: str) -> tuple[Column, ...]:
    return (
        *_layout_columns(settings, order),
        *(weekday_indicators("date") if settings.day_of_week else []),
        col("date"),
        *(col(name).alias(f"{name}_raw") for name in CATEGORIES),
        *(
            when(col(f"{name}_active"), col(name)).alias(settings.vehicle_column(name))
            for name in VEHICLES
        ),
        col("kpi").alias("kpi_raw"),
        *(
            zero_guarded_log(col(name)).alias(f"{name}_log")
            for name in (*CATEGORIES, "kpi")
        ),
    )


def _layout_columns(settings: MatrixSettings, order: str) -> list[Column]:
    index = row_index(settings.by, order, settings.first_row_index).alias("row_index")
    return [*map(col, settings.by), index, *map(col, ACTIVE_FLAGS)]


def _filter_to_feed_spine(days: DataFrame, settings: MatrixSettings) -> DataFrame:
    error_message = concat_ws(
        " ", lit("No KPI row for the first logged airing:"), *settings.by, "anchor_date"
    )
    anchor_missing = col("anchor_date").isNotNull() & ~col("anchor_found")
    row_filter = when(anchor_missing, raise_error(error_message)).otherwise(
        col("on_feed_spine")
    )
    return with_feed_spine(days, settings.by).filter(row_filter)


def _widen_money_columns(matrix: DataFrame) -> DataFrame:
    """Cast money columns to a common type, whether they were aggregated or reported daily."""
    money_columns = [name for name, dtype in matrix.dtypes if dtype == MONEY_TYPE]
    return matrix.withColumns(
        {name: col(name).cast(MONEY_TOTAL_TYPE) for name in money_columns}
    )
