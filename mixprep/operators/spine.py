"""Determine which days and vehicles are modelled for each series.

The date *spine* of a series is the sequence of KPI days that its matrix is built on. These
functions operate on the output of ``outer_join_daily``, so their windows see at most one row per
series and calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    min_by,
    row_number,
    unix_date,
    when,
)

from mixprep.operators.daily import get_latest_sales, outer_join_daily
from mixprep.vocabulary import ADVERTISER_KEY, VEHICLES


def calendar_window(
    start: int, end: int, by: Sequence[str] = ADVERTISER_KEY
) -> WindowSpec:
    """Return a per-series window from ``start`` to ``end`` calendar days from the current row."""
    return Window.partitionBy(*by).orderBy(unix_date("date")).rangeBetween(start, end)


def row_index(by: Sequence[str], order_by: str = "date", start: int = 1) -> Column:
    """Return the row number of each day within its series, counting from ``start``."""
    return row_number().over(Window.partitionBy(*by).orderBy(order_by)).cast(
        "bigint"
    ) + (start - 1)


def day_index(by: Sequence[str] = ADVERTISER_KEY) -> Column:
    """Number spine days from 1, with 0 before the spine. Days without a KPI row are not counted."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return count_if("on_spine").over(running_window).alias("day_num_increment")


def with_spine(days: DataFrame, by: Sequence[str] = ADVERTISER_KEY) -> DataFrame:
    """Add the series' ``first_airing`` date and an ``on_spine`` flag for KPI days on or after it."""
    first_airing = expr("min(if(has_airings, date, NULL))").over(
        Window.partitionBy(*by)
    )
    return days.withColumn("first_airing", first_airing).selectExpr(
        "*", "has_kpi AND (date >= first_airing) IS TRUE AS on_spine"
    )


def with_feed_spine(days: DataFrame, by: Sequence[str] = ADVERTISER_KEY) -> DataFrame:
    """Flag spine rows by input order instead of date order.

    ``days`` must have each day's first ``airing_position`` and ``kpi_position``. ``anchor_date``
    is the date of the first airing in input order, and ``anchor_found`` is whether that date has a
    KPI row. ``on_feed_spine`` flags that row and all subsequent rows, regardless of date.
    """
    series_window = Window.partitionBy(*by)
    position = col("kpi_position")
    anchor_position = F.min(when(col("date") == col("anchor_date"), position)).over(
        series_window
    )
    with_anchor = days.withColumn(
        "anchor_date", min_by("date", "airing_position").over(series_window)
    )
    return with_anchor.withColumns(
        {
            "anchor_found": anchor_position.isNotNull(),
            "on_feed_spine": coalesce(position >= anchor_position, lit(False)),
        }
    )


def with_active_vehicles(
    days: DataFrame,
    by: Sequence[str] = ADVERTISER_KEY,
    active_vehicles: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``<vehicle>_active`` flags, true if the vehicle's total over the series is positive.

    An explicit ``active_vehicles`` list overrides that check for every series.
    """
    series_window = Window.partitionBy(*by)

    def is_active(vehicle: str) -> Column:
        if active_vehicles is not None:
            return lit(vehicle in active_vehicles)
        return (F.sum(vehicle).over(series_window) > 0).eqNullSafe(True)

    return days.withColumns(
        {f"{vehicle}_active": is_active(vehicle) for vehicle in VEHICLES}
    )


def is_lead_in() -> Column:
    """Match days with KPI and vehicle reports before the first airing, if any vehicle is active."""
    any_active = " OR ".join(f"{vehicle}_active" for vehicle in VEHICLES)
    return expr(f"has_kpi AND has_vehicles AND ({any_active}) AND date < first_airing")


def join_daily_sales(daily_airings: DataFrame, kpi: DataFrame) -> DataFrame:
    """Outer join daily airing metrics with a KPI feed's latest ``sales`` and flag the spine."""
    return with_spine(
        outer_join_daily(
            ADVERTISER_KEY, airings=daily_airings, kpi=get_latest_sales(kpi)
        )
    )


def is_sales_day() -> Column:
    """Match spine days from ``join_daily_sales`` with non-null sales."""
    return col("on_spine") & col("sales").isNotNull()
