"""Backfill the daily TV category table in resumable steps, skipping completed months."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, last_day

from mixprep.functions.dates import date_literal, month_start
from mixprep.functions.numbers import sum_money, total
from mixprep.plans.reports.spend import aggregate_category_days
from mixprep.session import new_work_folder
from mixprep.sources.monthly_table import MonthlyTable
from mixprep.sources.tables import read_table
from mixprep.vocabulary import ADVERTISER_KEY

SCHEMA = """
    advertiser_id bigint, date date, category string, airing_count bigint, cost decimal(28,2),
    impressions bigint, month_start date
"""


def list_airing_months(airings: DataFrame) -> list[dt.date]:
    """Return the sorted start dates of all months with at least one airing."""
    months = airings.select(month_start("airing_date")).dropna().distinct()
    return sorted(row.month_start for row in months.collect())


def write_months(
    airings: DataFrame, table: MonthlyTable, months: Sequence[dt.date]
) -> None:
    """Compute and write the given ``months``, overwriting only their partitions."""
    first_month = date_literal(min(months))
    last_month = date_literal(max(months))
    # Filter on the raw date column so predicate pushdown can skip the other months' files.
    date_filter = col("airing_date").between(first_month, last_day(last_month))
    table.write(
        aggregate_category_days(airings.filter(date_filter)).select(
            "*", month_start("date")
        ),
        months,
    )


def run_backfill_step(
    airings: DataFrame, table: MonthlyTable, months: Sequence[dt.date], max_months: int
) -> list[dt.date]:
    """Write up to ``max_months`` pending ``months`` and return them, or an empty list when done.

    Steps are stateless: each one reads its progress from the table, just as a restart would.
    """
    next_months = sorted(set(months) - table.finished_months())[:max_months]
    if next_months:
        write_months(airings, table, next_months)
    return next_months


def backfill_category_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months_per_step: int = 12,
) -> DataFrame:
    """Backfill the months missing from the table at ``output`` and return its monthly totals."""
    airings = read_table(spark, data_dir, "airings")
    table = MonthlyTable(
        spark, output or new_work_folder(spark, "category-days"), SCHEMA
    )
    months = list_airing_months(airings)
    while run_backfill_step(airings, table, months, months_per_step):
        pass
    return (
        table.read()
        .groupBy("month_start", "category")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct(*ADVERTISER_KEY).alias("advertiser_count"),
            total("airing_count").alias("airing_count"),
            sum_money("cost").alias("cost"),
            total("impressions").alias("impressions"),
        )
    )
