"""Aggregate logs and feeds to one row per series and day, and join the resulting daily tables.

This is the main data reduction step. Every aggregation is partitioned by series and date, and the
task count scales with the input, so a skewed series is not a bottleneck. The output per series is
bounded by the number of calendar days, and only that output is used for windows or model fitting.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    stack,
    when,
)

from mixprep.functions.airings import category_rules, category_sums, effective_cost
from mixprep.functions.numbers import finite_or_null, sum_money, total
from mixprep.operators.joins import fits_broadcast
from mixprep.operators.partitions import repartition_by_size
from mixprep.session import materialize
from mixprep.vocabulary import ADVERTISER_KEY, SPOT_COLUMNS


def dated(df: DataFrame, date_column: str) -> DataFrame:
    """Drop rows where ``date_column`` is null and rename that column to ``date``."""
    return df.filter(f"{date_column} IS NOT NULL").withColumnRenamed(
        date_column, "date"
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since they would propagate through sums."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    cleaned = {name: finite_or_null(col(f"`{name}`")) for name in float_columns}
    return df.withColumns(cleaned) if cleaned else df


def group_by_day(airings: DataFrame, by: Sequence[str] = ADVERTISER_KEY) -> GroupedData:
    """Group airings by ``by`` and ``date``, excluding those with a null date."""
    return _repartition_by_day(dated(airings, "airing_date"), by).groupBy(*by, "date")


def get_first_airing_dates(airings: DataFrame) -> DataFrame:
    """Return each advertiser's earliest airing ``date``, which is enough to build a date spine."""
    return (
        dated(airings, "airing_date")
        .groupBy(*ADVERTISER_KEY)
        .agg(F.min("date").alias("date"))
    )


def airing_aggregates() -> list[Column]:
    """Return aggregate expressions for ``airing_count``, effective ``cost`` and ``impressions``."""
    return [
        count("*").alias("airing_count"),
        sum_money(effective_cost()).alias("cost"),
        total("impressions").alias("impressions"),
    ]


def aggregate_by_category(
    airings: DataFrame,
    measure: str = "cost",
    strict_flags: bool = False,
    by: Sequence[str] = ADVERTISER_KEY,
) -> DataFrame:
    """Sum ``measure`` per day and category, keeping days with only uncategorised airings.

    The result has one column per category.
    """
    return group_by_day(airings, by).agg(*category_sums(measure, strict_flags))


def explode_categories(airings: DataFrame) -> DataFrame:
    """Return one row per airing and matching ``category``."""
    labels = [when(rule, category) for category, rule in category_rules().items()]
    labelled = airings.select("*", stack(lit(len(labels)), *labels).alias("category"))
    return labelled.filter(col("category").isNotNull())


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key, plus any ``extra_aggs``.

    Tied rows must be exact duplicates. Unlike a ranking window, this never moves all of a key's
    rows to one partition.
    """
    value_columns = (name for name in df.columns if name not in keys)
    latest_aggs = (
        expr(f"max_by(`{name}`, `{order_by}`) AS `{name}`") for name in value_columns
    )
    return df.groupBy(*keys).agg(*latest_aggs, *extra_aggs)


def latest_spots(
    airings: DataFrame, columns: Sequence[str] = SPOT_COLUMNS
) -> DataFrame:
    """Return ``airing_id`` and ``columns`` from the most recently received version of each spot.

    Duplicates are rare. If their ids can be broadcast, only those rows are sorted or shuffled.
    """
    versions = airings.select("airing_id", *columns, "received_at")
    spot_key = ["airing_id"]
    counts = repartition_by_size(versions, spot_key).groupBy(*spot_key).count()
    duplicate_ids = materialize(counts.filter("count > 1").select(*spot_key))
    if not fits_broadcast(duplicate_ids):
        return get_latest_rows(versions, spot_key, "received_at").drop("received_at")
    unique, duplicates = (
        versions.join(broadcast(duplicate_ids), spot_key, how)
        for how in ("anti", "semi")
    )
    return unique.unionByName(
        get_latest_rows(duplicates, spot_key, "received_at")
    ).drop("received_at")


def current_kpi(reports: DataFrame, by: Sequence[str] = ADVERTISER_KEY) -> DataFrame:
    """Deduplicate a KPI feed by series and ``date``, keeping the last report in feed order."""
    return _get_latest_reports(dated(reports, "kpi_date"), "kpi_row_id", by)


def get_latest_vehicles(
    reports: DataFrame, by: Sequence[str] = ADVERTISER_KEY
) -> DataFrame:
    """Deduplicate a vehicle feed by series and ``date``, keeping the last report in feed order."""
    return _get_latest_reports(dated(reports, "vehicle_date"), "vehicle_row_id", by)


def get_latest_sales(reports: DataFrame) -> DataFrame:
    """Return each advertiser's daily ``sales``, deduplicated with ``current_kpi``."""
    return current_kpi(
        reports.select(*ADVERTISER_KEY, "kpi_date", "kpi_row_id", "sales")
    )


def _get_latest_reports(
    reports: DataFrame, row_id: str, by: Sequence[str]
) -> DataFrame:
    return get_latest_rows(
        _repartition_by_day(reports.drop("received_at"), by), [*by, "date"], row_id
    ).drop(row_id)


def _repartition_by_day(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Apply ``repartition_by_size`` by series and date, co-locating an advertiser's sub-series.

    Skipped if ``by`` is empty, since a single series has too few days to need it.
    """
    series_keys = ADVERTISER_KEY if set(ADVERTISER_KEY) <= set(by) else by
    return repartition_by_size(df, [*series_keys, "date"]) if by else df


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def outer_join_daily(by: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Full outer join daily tables on ``by`` and ``date``, adding ``has_<table>`` flags.

    This takes one shuffle regardless of the number of tables, and leaves each series in a single
    partition for downstream windows. A duplicate key in any table fails the job with an error
    naming the key, whereas a regular join would silently fan out.
    """
    keys = [*by, "date"]
    flags = [f"has_{name}" for name in tables]
    unioned = union_tables(
        tables[name].selectExpr("*", f"1 AS has_{name}") for name in tables
    )
    value_columns = [
        column for df in tables.values() for column in df.columns if column not in keys
    ]
    daily = (
        (repartition_by_size(unioned.repartition(*by), by) if by else unioned)
        .groupBy(*keys)
        .agg(
            *(
                expr(f"first(`{name}`) IGNORE NULLS AS `{name}`")
                for name in value_columns
            ),
            *(expr(f"count({flag}) AS {flag}") for flag in flags),
        )
    )
    error_message = concat_ws(
        " ", lit("A daily table has more than one row for"), *keys
    )
    uniqueness_check = assert_true(
        greatest(lit(1), *flags) == 1, error_message
    ).isNull()
    return daily.filter(uniqueness_check).withColumns(
        {flag: expr(f"{flag} > 0") for flag in flags}
    )
