"""Deduplicate feeds with redelivered and restated rows, keeping the latest version per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by, min_by

from mixprep.operators.daily import get_latest_rows, nullify_non_finite
from mixprep.sources.latest_table import LatestVersionTable
from mixprep.streaming.runtime import (
    StreamJob,
    replay_in_arrival_order,
    create_upsert_job,
)
from mixprep.vocabulary import (
    ADVERTISER_KEY,
    KPI_METRICS,
    MONEY_TOTAL_TYPE,
    SPOT_COLUMNS,
)


def keep_latest_airings(airings: DataFrame, folder: str) -> StreamJob:
    """Maintain each spot's latest version and delivery count, ignoring exact duplicates."""
    spark = airings.sparkSession
    latest_table = LatestVersionTable(
        spark, folder, ["airing_id"], "received_at", "delivery_count"
    )
    versions = airings.select("airing_id", "received_at", *SPOT_COLUMNS)
    writer = versions.writeStream.foreachBatch(
        lambda batch_df, batch_id: latest_table.upsert(batch_df, str(batch_id))
    )
    return StreamJob(
        spark, folder, writer, lambda: latest_table.read().drop("received_at")
    )


def keep_current_kpi(reports: DataFrame, folder: str) -> StreamJob:
    """Maintain each day's latest KPI report and the change in sales since its first report."""
    keys = [*ADVERTISER_KEY, "kpi_date"]
    sales_revision = max_by("sales", "kpi_row_id") - min_by("sales", "kpi_row_id")
    latest_reports = get_latest_rows(
        nullify_non_finite(
            reports.dropna(subset="kpi_date").select(*keys, "kpi_row_id", *KPI_METRICS)
        ),
        keys,
        "kpi_row_id",
        count("*").alias("report_count"),
        sales_revision.cast(MONEY_TOTAL_TYPE).alias("sales_revision"),
    )
    return create_upsert_job(latest_reports, keys, folder)


def stream_latest_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full airing log and return the latest version of each spot."""
    return replay_in_arrival_order(spark, data_dir, keep_latest_airings, "airings")


def stream_current_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all KPI reports and return the latest one per advertiser and day."""
    return replay_in_arrival_order(spark, data_dir, keep_current_kpi, "kpi")
