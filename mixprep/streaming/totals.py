"""Running TV totals. They have no watermark, because an airing may be logged months late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, date_add, explode

from mixprep.functions.airings import category_count, category_sums
from mixprep.operators.daily import airing_aggregates, dated, group_by_day
from mixprep.streaming.runtime import (
    StreamJob,
    replay_in_arrival_order,
    create_upsert_job,
)
from mixprep.vocabulary import ADVERTISER_KEY


def keep_category_totals(airings: DataFrame, folder: str) -> StreamJob:
    """Maintain each advertiser's daily cost per category and count of categorised airings."""
    totals = group_by_day(airings.filter(category_count() > 0)).agg(
        count("*").alias("airing_count"), *category_sums("cost", suffix="_raw")
    )
    return create_upsert_job(totals, [*ADVERTISER_KEY, "date"], folder)


def keep_trailing_spend(airings: DataFrame, folder: str, days: int = 7) -> StreamJob:
    """Maintain each advertiser's airings, cost and audience over a sliding window of ``days``."""
    end_dates = array(*(date_add("date", offset) for offset in range(days)))
    totals = (
        dated(airings, "airing_date")
        .withColumn("end_date", explode(end_dates))
        .groupBy(*ADVERTISER_KEY, "end_date")
        .agg(*airing_aggregates())
    )
    return create_upsert_job(totals, [*ADVERTISER_KEY, "end_date"], folder)


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full airing log and return the daily cost per category."""
    return replay_in_arrival_order(spark, data_dir, keep_category_totals, "airings")


def stream_trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full airing log and return the sliding seven-day totals for budget pacing."""
    return replay_in_arrival_order(spark, data_dir, keep_trailing_spend, "airings")
