"""Incrementally maintain the zero-filled matrix from the three streaming feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from mixprep.operators.joins import broadcast_if_small
from mixprep.plans.upkeep.refresh import MATRIX_KEYS, folded_days, rebuild_advertisers
from mixprep.session import joins_in_place, materialize
from mixprep.sources.keyed_table import KeyedTable
from mixprep.sources.tables import Feeds
from mixprep.streaming.runtime import (
    StreamJob,
    replay_in_arrival_order,
    upsert_micro_batch,
)
from mixprep.vocabulary import ADVERTISER_KEY


def keep_dense_matrix(
    airings: DataFrame, kpi: DataFrame, vehicles: DataFrame, folder: str
) -> StreamJob:
    """Keep ``<folder>/matrix`` up to date with all data received so far.

    One streaming aggregation reduces the three feeds to a row per advertiser and day, regardless of
    arrival order. Each batch upserts the changed days and rebuilds only the affected advertisers,
    from the stored days and never from the raw feeds. Both tables are shuffled once by advertiser,
    and that partitioning is reused to select their latest rows, build the matrix and diff it
    against the previous version.
    """
    spark = airings.sparkSession
    days = KeyedTable(spark, f"{folder}/days", MATRIX_KEYS, clustered=True)
    matrix = KeyedTable(spark, f"{folder}/matrix", MATRIX_KEYS, clustered=True)

    def process_batch(changed_days: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(days, changed_days, batch_id)
        batch = str(batch_id)
        advertisers = materialize(
            days.changes(batch).select(*ADVERTISER_KEY).distinct()
        )
        changed_keys = broadcast_if_small(advertisers)
        with joins_in_place(spark):
            rebuild_advertisers(matrix, days.read(changed_keys), changed_keys, batch)

    daily_aggregates = folded_days(Feeds(airings, kpi, vehicles)).filter(
        isnotnull("date")
    )
    writer = daily_aggregates.writeStream.outputMode("update").foreachBatch(
        process_batch
    )
    return StreamJob(spark, folder, writer, matrix.read)


def stream_dense_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all three feeds and return the stored matrix, which equals the batch job's output."""
    return replay_in_arrival_order(
        spark, data_dir, keep_dense_matrix, "airings", "kpi", "vehicles"
    )
