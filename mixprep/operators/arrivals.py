"""Split a stored feed into batches by arrival time."""

from collections.abc import Iterable
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, to_date

from mixprep.functions.dates import date_literal
from mixprep.operators.daily import union_tables

DEFAULT_BATCHES = 3


class ArrivalPeriod(NamedTuple):
    """A range of whole days, named by its dates and row count so the name is stable across reruns."""

    name: str
    holds: Column


def split_arrival_periods(
    feeds: Iterable[DataFrame], count: int = DEFAULT_BATCHES
) -> list[ArrivalPeriod]:
    """Split the ``received_at`` range into up to ``count`` consecutive periods of similar row count.

    Only daily counts are collected to the driver. Empty input still yields one period.
    """
    arrivals_df = union_tables(
        feed.select(to_date("received_at").alias("day")) for feed in feeds
    )
    daily_counts = sorted(
        arrivals_df.groupBy("day").agg(F.count("*").alias("rows")).collect()
    )
    if not daily_counts:
        return [ArrivalPeriod("empty", lit(True))]
    *row_offsets, total_rows = accumulate((day.rows for day in daily_counts), initial=0)
    period_by_day = {
        day: offset * count // total_rows
        for day, offset in zip(daily_counts, row_offsets)
    }
    return [
        _build_period(list(group))
        for _, group in groupby(daily_counts, period_by_day.get)
    ]


def _build_period(daily_counts: list) -> ArrivalPeriod:
    first = daily_counts[0].day
    last = daily_counts[-1].day
    start = date_literal(first).cast("timestamp_ntz")
    end = date_add(date_literal(last), 1).cast("timestamp_ntz")
    received_at = col("received_at")
    name = f"{first}..{last}-{sum(day.rows for day in daily_counts)}-rows"
    return ArrivalPeriod(name, (received_at >= start) & (received_at < end))
