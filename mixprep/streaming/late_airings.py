"""Detect late-arriving airings using a per-advertiser watermark.

An airing's watermark (``mark``) is the latest airing date that its advertiser had delivered before
it arrived. Spark's built-in watermark cannot express that, as it is shared by all keys and advances
only between batches. Watermarks are instead computed as a running maximum, and each advertiser's
latest one is persisted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, spark_partition_id, struct

from mixprep.functions.airings import effective_cost
from mixprep.functions.numbers import sum_money
from mixprep.functions.rows import explode_variants
from mixprep.operators.daily import group_by_day
from mixprep.operators.joins import lookup_join
from mixprep.operators.running import with_prior_max
from mixprep.session import cached, materialize
from mixprep.sources.keyed_table import BatchLog, KeyedTable
from mixprep.streaming.runtime import StreamJob, replay_in_arrival_order
from mixprep.vocabulary import ADVERTISER_KEY

_DELIVERY_KEYS = (*ADVERTISER_KEY, "received_at")


def keep_late_airings(
    airings: DataFrame, folder: str, grace_days: int = 7
) -> StreamJob:
    """Append airings dated more than ``grace_days`` before their watermark to ``<folder>/late``.

    The feed must arrive in ``received_at`` order. The job's result lists the days affected by late
    airings, so that the matrices built on those days can be rebuilt.
    """
    spark = airings.sparkSession
    late_log = BatchLog(spark, f"{folder}/late")
    watermark_table = KeyedTable(spark, f"{folder}/marks", ADVERTISER_KEY)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        batch = str(batch_id)
        rows = rows.dropna(subset="airing_date")
        with (
            cached(_summarize_deliveries(rows, watermark_table)) as deliveries,
            cached(_compute_watermarks(deliveries)) as watermarks,
        ):
            # Duplicate rows differ only in their input partition, which is stable across retries.
            spread_by = struct("airing_id", spark_partition_id())
            late_deliveries = watermarks.filter(datediff("mark", "oldest") > grace_days)
            candidates = _filter_late_candidates(
                rows, late_deliveries, grace_days, spread_by
            )
            with_watermark = lookup_join(
                candidates,
                late_deliveries.drop("newest", "oldest"),
                _DELIVERY_KEYS,
                spread_by,
            )
            with_lateness = with_watermark.withColumn(
                "days_behind", datediff("mark", "airing_date")
            )
            late_log.append(
                with_lateness.filter(col("days_behind") > grace_days), batch
            )
            # Commit the watermarks last, so that a batch retried before then reads the same state.
            max_aggs = (
                F.max(name).alias(name) for name in ("received_at", "mark", "newest")
            )
            watermark_table.upsert(
                watermarks.groupBy(*ADVERTISER_KEY).agg(*max_aggs), batch
            )

    def summarize_late_days() -> DataFrame:
        return group_by_day(late_log.read()).agg(
            count("*").alias("late_count"),
            sum_money(effective_cost()).alias("late_cost"),
            F.max("days_behind").alias("max_days_behind"),
        )

    return StreamJob(
        spark,
        folder,
        airings.writeStream.foreachBatch(process_batch),
        summarize_late_days,
    )


def stream_late_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full airing log and return the days affected by late airings."""
    return replay_in_arrival_order(
        spark, data_dir, keep_late_airings, "airings", without=()
    )


def _summarize_deliveries(rows: DataFrame, watermark_table: KeyedTable) -> DataFrame:
    """Return the ``newest`` and ``oldest`` airing date of each delivery.

    Prior batches are represented by two rows per advertiser: the last delivery and everything
    before it. They are kept separate because this batch may continue the last delivery.
    """
    date_range_aggs = F.max("newest").alias("newest"), F.min("oldest").alias("oldest")
    new_rows = rows.selectExpr(
        *_DELIVERY_KEYS, "airing_date AS newest", "airing_date AS oldest"
    )
    if not watermark_table.exists():
        return new_rows.groupBy(*_DELIVERY_KEYS).agg(*date_range_aggs)
    before_last_delivery = col("received_at") - expr("INTERVAL 1 MICROSECOND")
    history = explode_variants(
        [
            {"received_at": before_last_delivery, "newest": col("mark")},
            {"received_at": col("received_at"), "newest": col("newest")},
        ]
    )
    prior_state = watermark_table.read(new_rows.select(*ADVERTISER_KEY).distinct())
    combined = new_rows.unionByName(
        prior_state.select(*ADVERTISER_KEY, history), allowMissingColumns=True
    )
    return combined.groupBy(*_DELIVERY_KEYS).agg(*date_range_aggs)


def _filter_late_candidates(
    rows: DataFrame, late_deliveries: DataFrame, grace_days: int, spread_by: Column
) -> DataFrame:
    """Pre-filter to rows that may be late, so that the rest are not shuffled in the watermark join.

    An advertiser's ``lead`` is the maximum number of days from ``received_at`` to the watermark
    across its ``late_deliveries``.
    """
    lead = F.max(datediff("mark", "received_at")).alias("lead")
    leads = materialize(late_deliveries.groupBy(*ADVERTISER_KEY).agg(lead))
    max_days_behind = datediff("received_at", "airing_date") + col("lead")
    with_lead = lookup_join(rows, leads, ADVERTISER_KEY, spread_by)
    return with_lead.filter(max_days_behind > grace_days).drop("lead")


def _compute_watermarks(deliveries: DataFrame) -> DataFrame:
    watermarks = with_prior_max(deliveries, ADVERTISER_KEY, "received_at", ["newest"])
    return watermarks.withColumnRenamed("earlier_newest", "mark")
