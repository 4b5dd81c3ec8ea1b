"""Date and time expressions that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, hour, lit, to_date, trunc, unix_date

from mixprep.vocabulary import WEEKDAYS


def date_literal(date: dt.date) -> Column:
    """Return a date literal that is the same day in Spark and Python, even before 1583."""
    return lit(date.isoformat()).cast("date")


def weekday_number(date: Column | str) -> Column:
    """Return the ISO weekday number, from 1 for Monday to 7 for Sunday."""
    return F.weekday(date) + 1


def weekday_name(date: Column | str) -> Column:
    """Return the full English name of the weekday."""
    names = [day.capitalize() for day in (*WEEKDAYS, "sunday")]
    return get(lit(names), F.weekday(date))


def weekday_indicators(date: Column | str) -> list[Column]:
    """Return 0/1 indicator columns for Monday to Saturday. All are 0 for Sundays and null dates."""
    weekday = F.weekday(date)
    return [
        weekday.eqNullSafe(index).cast("int").alias(day)
        for index, day in enumerate(WEEKDAYS)
    ]


def month_start(date_or_timestamp: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(to_date(date_or_timestamp), "month").alias("month_start")


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week").alias("week_start")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to exact decimal seconds since the Unix epoch."""
    return (col(timestamp_col) - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(20,6)"
    )


def epoch_hour(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to whole hours since the Unix epoch."""
    return unix_date(to_date(timestamp_col)).cast("bigint") * 24 + hour(timestamp_col)
