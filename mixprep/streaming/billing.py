"""Monitor the error of the cost fallback by joining estimated spots to their later bills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mixprep.operators.daily import union_tables
from mixprep.operators.joins import broadcast_if_small, two_sided_salted_join
from mixprep.session import cached
from mixprep.sources.keyed_table import BatchLog, InsertOnlyTable
from mixprep.streaming.runtime import StreamJob, replay_in_arrival_order
from mixprep.vocabulary import ADVERTISER_KEY, MONEY_TOTAL_TYPE

# Maximum number of days between logging a spot and receiving a matching bill.
BILLING_DAYS = 30


def keep_billed_estimates(
    airings: DataFrame, corrections: DataFrame, folder: str
) -> StreamJob:
    """Join each spot logged at cost 0 to its bills from the next 30 days and append the matches.

    Estimates and bills are persisted, and each batch is joined to the stored rows for its spots.
    There is no watermark, so late and out-of-order rows are always matched.
    """
    spark = airings.sparkSession
    feeds = _select_estimates(airings), _select_bills(corrections)
    estimates = InsertOnlyTable(
        spark, f"{folder}/estimates", ["airing_id", "logged_at"]
    )
    bills = InsertOnlyTable(spark, f"{folder}/bills", ["airing_id", "correction_id"])
    matches = BatchLog(spark, f"{folder}/table")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = str(batch_id)
        is_bill = col("billed_at").isNotNull()
        new_estimates = estimates.insert(
            batch_df.filter(~is_bill).select(*feeds[0].columns), batch
        )
        new_bills = bills.insert(
            batch_df.filter(is_bill).select(*feeds[1].columns), batch
        )
        # Join new estimates to all bills, and new bills only to prior estimates, to avoid duplicates.
        prior_estimates = _lookup_by_airing_id(estimates, new_bills).join(
            new_estimates, estimates.keys, "left_anti"
        )
        with (
            cached(
                _union_with_leg_index(new_estimates, prior_estimates)
            ) as estimates_df,
            cached(
                _union_with_leg_index(
                    _lookup_by_airing_id(bills, new_estimates), new_bills
                )
            ) as bills_df,
        ):
            matches.append(
                match_estimates_to_bills(estimates_df, bills_df, ["airing_id", "leg"]),
                batch,
            )

    return StreamJob(
        spark,
        folder,
        union_tables(feeds).writeStream.foreachBatch(process_batch),
        matches.read,
    )


def stream_billed_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return each matched estimate with its billed cost."""
    return replay_in_arrival_order(
        spark, data_dir, keep_billed_estimates, "airings", "airing_corrections"
    )


def match_estimates_to_bills(
    estimates: DataFrame, bills: DataFrame, keys: list[str]
) -> DataFrame:
    """Join estimates to bills within the billing window, salting skewed keys on either side."""
    in_billing_window = (
        f"billed_at BETWEEN logged_at AND logged_at + INTERVAL {BILLING_DAYS} DAYS"
    )
    error = col("estimated_value") - col("billed_cost")
    return (
        two_sided_salted_join(
            estimates, bills, keys, spread_by=("logged_at", "correction_id")
        )
        .filter(in_billing_window)
        .select(
            "correction_id",
            "logged_at",
            "airing_id",
            *ADVERTISER_KEY,
            "estimated_value",
            "billed_cost",
            error.cast(MONEY_TOTAL_TYPE).alias("estimate_error"),
        )
    )


def _select_estimates(airings: DataFrame) -> DataFrame:
    return airings.filter(col("airing_cost") == 0).select(
        "airing_id",
        col("received_at").alias("logged_at"),
        *ADVERTISER_KEY,
        col("airing_estimated_value").alias("estimated_value"),
    )


def _select_bills(corrections: DataFrame) -> DataFrame:
    cost = col("airing_cost")
    return corrections.filter((col("change_type") == "upsert") & (cost > 0)).select(
        "airing_id",
        "correction_id",
        col("received_at").alias("billed_at"),
        cost.alias("billed_cost"),
    )


def _lookup_by_airing_id(table: InsertOnlyTable, df: DataFrame) -> DataFrame:
    return table.read(broadcast_if_small(df.select("airing_id").distinct()))


def _union_with_leg_index(*dfs: DataFrame) -> DataFrame:
    return union_tables(
        df.withColumn("leg", lit(index)) for index, df in enumerate(dfs)
    )
