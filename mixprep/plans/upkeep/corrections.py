"""Merge re-priced, moved, added and cancelled spots into a stored table of spots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from mixprep.functions.airings import effective_cost
from mixprep.functions.dates import month_start
from mixprep.functions.numbers import to_money, sum_money
from mixprep.operators.arrivals import DEFAULT_BATCHES, split_arrival_periods
from mixprep.operators.daily import (
    dated,
    get_latest_rows,
    latest_spots,
    explode_categories,
)
from mixprep.operators.joins import broadcast_if_small
from mixprep.plans.matrices.from_feeds import build_feed_matrix
from mixprep.session import cached, new_work_folder
from mixprep.sources.keyed_table import InsertOnlyTable, KeyedTable
from mixprep.sources.tables import read_feeds, read_table
from mixprep.vocabulary import ADVERTISER_KEY, SPOT_COLUMNS

CHANGE_TYPES = ("upsert", "cancel")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued correction with a valid change type for each spot."""
    valid_corrections = corrections.filter(
        col("change_type").isin(*CHANGE_TYPES)
    ).select(
        "airing_id",
        *SPOT_COLUMNS,
        "correction_id",
        (col("change_type") == "cancel").alias("cancelled"),
    )
    return get_latest_rows(valid_corrections, ["airing_id"], "correction_id")


def corrected_spots(airings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply all corrections in one batch and return the active spots without storing them."""
    latest_corrections = get_latest_corrections(corrections)
    uncorrected = latest_spots(airings).join(
        latest_corrections, "airing_id", "left_anti"
    )
    return uncorrected.unionByName(
        latest_corrections.filter(~col("cancelled")).select(*uncorrected.columns)
    )


class SpotTable:
    """A table with one row per spot, holding its latest logged or corrected version.

    Each row stores the ID of the last correction applied, and cancelled spots are soft-deleted.
    Duplicate and out-of-order corrections are therefore safe: an older correction never
    overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spots = KeyedTable(spark, f"{path}/spots", ["airing_id"])
        self.quarantine = InsertOnlyTable(
            spark, f"{path}/quarantine", ["correction_id"]
        )

    def log(self, airings: DataFrame, batch: str) -> None:
        """Upsert new spots and newer versions from ``airings``. Corrections take precedence."""
        batch = f"log-{batch}"
        if self._spots.has_batch(batch):
            return
        versions = airings.withColumn("logged_at", col("received_at"))
        correction_defaults = {
            "correction_id": lit(None).cast("bigint"),
            "cancelled": lit(False),
        }
        updates = latest_spots(versions, ["logged_at", *SPOT_COLUMNS]).withColumns(
            correction_defaults
        )
        if self._spots.exists():
            payload = struct(*SPOT_COLUMNS, *correction_defaults)
            existing = self._spots.read(airings.select("airing_id").distinct()).select(
                "airing_id", col("logged_at").alias("known_at"), payload.alias("stored")
            )
            corrected_payload = when(
                col("stored.correction_id").isNotNull(), col("stored")
            )
            updates = (
                updates.join(existing, "airing_id", "left")
                .filter(col("known_at").isNull() | (col("logged_at") > col("known_at")))
                .select(
                    "airing_id",
                    "logged_at",
                    coalesce(corrected_payload, payload).alias("content"),
                )
                .select("airing_id", "logged_at", "content.*")
            )
        self._spots.upsert(updates, batch)

    def merge(self, corrections: DataFrame, batch: str) -> None:
        """Apply a batch of corrections. Those with an unknown change type are quarantined once."""
        if self._spots.has_batch(batch):
            return
        is_valid_type = col("change_type").isin(*CHANGE_TYPES).eqNullSafe(True)
        self.quarantine.insert(corrections.filter(~is_valid_type), batch)
        with cached(get_latest_corrections(corrections)) as latest_corrections:
            existing = self._spots.read(
                broadcast_if_small(latest_corrections.select("airing_id"))
            ).select("airing_id", "logged_at", col("correction_id").alias("decided_by"))
            is_newer = coalesce(col("correction_id") > col("decided_by"), lit(True))
            updates = (
                latest_corrections.join(existing, "airing_id", "left")
                .filter(is_newer)
                .drop("decided_by")
            )
            self._spots.upsert(updates, batch)

    def read(self) -> DataFrame:
        """Return the active spots. ``origin`` is ``logged``, ``corrected`` or ``added``."""
        origin = (
            when(col("correction_id").isNull(), "logged")
            .when(col("logged_at").isNotNull(), "corrected")
            .otherwise("added")
        )
        active_spots = self._spots.read().filter(~col("cancelled"))
        return active_spots.select("airing_id", *SPOT_COLUMNS, origin.alias("origin"))


def merge_airing_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Store the logged spots, merge the corrections in arrival order and return the table.

    A rerun with the same ``output`` skips completed batches and ingests any airings and
    corrections that have arrived since.
    """
    table = SpotTable(spark, output or new_work_folder(spark, "spots"))
    airings = read_table(spark, data_dir, "airings")
    (full_period,) = split_arrival_periods([airings], 1)
    table.log(airings, full_period.name)
    corrections = read_table(spark, data_dir, "airing_corrections")
    for period in split_arrival_periods([corrections], batches):
        table.merge(corrections.filter(period.holds), period.name)
    return table.read()


def corrected_dense_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled matrix from deduplicated spots with all corrections applied.

    The uncorrected matrix counts every logged row, so re-sent and cancelled spots inflate it.
    """
    feeds = read_feeds(spark, data_dir)
    spots = corrected_spots(
        feeds.airings, read_table(spark, data_dir, "airing_corrections")
    )
    return build_feed_matrix(feeds._replace(airings=spots))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly category cost before and after deduplication and corrections.

    A large ``cost_change`` indicates that the model should be refitted on the corrected matrix.
    """
    airings = read_table(spark, data_dir, "airings")
    spots = corrected_spots(airings, read_table(spark, data_dir, "airing_corrections"))
    is_logged = col("logged")
    cost = effective_cost()
    logged_cost, corrected_cost = (
        sum_money(when(condition, cost)) for condition in (is_logged, ~is_logged)
    )
    combined = airings.select(*spots.columns, lit(True).alias("logged")).unionByName(
        spots.withColumn("logged", lit(False))
    )
    return (
        dated(explode_categories(combined), "airing_date")
        .groupBy(*ADVERTISER_KEY, month_start("date"), "category")
        .agg(
            count_if(is_logged).alias("logged_count"),
            count_if(~is_logged).alias("corrected_count"),
            logged_cost.alias("logged_cost"),
            corrected_cost.alias("corrected_cost"),
            to_money(corrected_cost - logged_cost).alias("cost_change"),
        )
    )
