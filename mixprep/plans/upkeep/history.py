"""Maintain an SCD Type 2 history of spots for point-in-time reads of the corrected airing log."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from mixprep.operators.arrivals import split_arrival_periods
from mixprep.operators.daily import union_tables
from mixprep.operators.joins import broadcast_if_small
from mixprep.operators.running import with_prior_max, with_prior_sum
from mixprep.plans.upkeep.corrections import CHANGE_TYPES
from mixprep.session import materialize, new_work_folder
from mixprep.sources.keyed_table import (
    CHANGE_TYPE,
    PARTITION_COLUMN,
    InsertOnlyTable,
    KeyedTable,
    diff_rows,
)
from mixprep.sources.tables import read_table
from mixprep.vocabulary import SPOT_COLUMNS

_SPOT_KEYS = ["airing_id"]

# Sort keys for event precedence, most significant first. Any correction overrides the log.
_EVENT_ORDER = ("is_correction", "correction_id", "received_at")

# Spots with more events than this are treated as skewed keys and split across tasks.
MAX_SHORT_TIMELINE = 10_000


def build_spot_events(airings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union logged versions and valid corrections as events. A null ``state`` is a cancellation."""
    state = struct(*SPOT_COLUMNS)
    change_type = col("change_type")
    log_events = airings.withColumns(
        {"is_correction": lit(False), "correction_id": lit(0), "state": state}
    )
    correction_events = corrections.filter(change_type.isin(*CHANGE_TYPES)).withColumns(
        {"is_correction": lit(True), "state": when(change_type == "upsert", state)}
    )
    return union_tables(
        feed.select(*_SPOT_KEYS, *_EVENT_ORDER, "state")
        for feed in (log_events, correction_events)
    )


def periods(events: DataFrame) -> DataFrame:
    """Return one row per spot and contiguous period of unchanged state, numbered by ``version_no``.

    ``valid_to`` is exclusive, and null for an open period. Each spot's events are processed in
    hourly buckets, so a spot that is constantly re-sent cannot overload a single task.
    """
    top_event = F.max(struct(*_EVENT_ORDER, "state")).alias("event")
    deduplicated = materialize(
        events.groupBy(*_SPOT_KEYS, "received_at").agg(top_event)
    )
    previous_state = col("earlier_event.state")
    new_state = greatest("earlier_event", "event")["state"]
    changes = (
        with_prior_max(deduplicated, _SPOT_KEYS, "received_at", ["event"])
        .filter(~previous_state.eqNullSafe(new_state))
        .select(
            *_SPOT_KEYS,
            "received_at",
            new_state.alias("state"),
            previous_state.isNotNull().alias("closes"),
            new_state.isNotNull().cast("int").alias("opens"),
        )
    )
    versioned_changes = with_prior_sum(
        materialize(changes), _SPOT_KEYS, "received_at", ["opens"], lit(True)
    )
    # A single change can both close the spot's previous period and open the next one.
    boundaries = versioned_changes.selectExpr(
        *_SPOT_KEYS,
        """stack(
            2,
            closes, earlier_opens, NULL, received_at, NULL,
            opens = 1, earlier_opens + 1, received_at, NULL, state
        ) AS (applies, version_no, valid_from, valid_to, state)""",
    )
    return (
        boundaries.filter("applies")
        .groupBy(*_SPOT_KEYS, col("version_no").cast("int").alias("version_no"))
        .agg(*(F.max(name).alias(name) for name in ("valid_from", "valid_to", "state")))
        .select(*_SPOT_KEYS, "version_no", "valid_from", "valid_to", "state.*")
    )


def _build_colocated_periods(colocated_events: DataFrame) -> DataFrame:
    """Compute ``periods`` without a shuffle for spots colocated by ``PARTITION_COLUMN``."""
    spot_window = Window.partitionBy(*_SPOT_KEYS, PARTITION_COLUMN).orderBy(
        "received_at"
    )
    # Events with the same timestamp share a window frame, so only the first can be a change.
    state = F.max(struct(*_EVENT_ORDER, "state")).over(spot_window)["state"]
    return (
        colocated_events.select(
            *_SPOT_KEYS, PARTITION_COLUMN, "received_at", state.alias("state")
        )
        .withColumn("before", lag("state").over(spot_window))
        .filter(~col("before").eqNullSafe(col("state")))
        .select(
            "*",
            count("state").over(spot_window).cast("int").alias("version_no"),
            col("received_at").alias("valid_from"),
            lead("received_at").over(spot_window).alias("valid_to"),
        )
        .filter(isnotnull("state"))
        .select(
            *_SPOT_KEYS,
            "version_no",
            "valid_from",
            "valid_to",
            "state.*",
            PARTITION_COLUMN,
        )
    )


class SpotHistory:
    """The stored validity ``periods`` of all spots. Updates rebuild only spots with new events."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._events = InsertOnlyTable(
            spark, f"{path}/events", [*_SPOT_KEYS, *_EVENT_ORDER]
        )
        self._periods = KeyedTable(
            spark, f"{path}/periods", [*_SPOT_KEYS, "version_no"]
        )

    def update(self, airings: DataFrame, corrections: DataFrame, batch: str) -> None:
        """Ingest a batch from both feeds, which may include late-arriving or duplicate rows."""
        # First complete any update that was interrupted between the two table writes.
        self._rebuild(self._events.last_batch())
        self._events.insert(build_spot_events(airings, corrections), batch)
        self._rebuild(batch)

    def read(self) -> DataFrame:
        return self._periods.read()

    def as_of(self, timestamp: dt.datetime) -> DataFrame:
        """Return a snapshot of the spots as of ``timestamp`` (UTC)."""
        snapshot_time = lit(timestamp.isoformat()).cast("timestamp_ntz")
        is_effective = (col("valid_from") <= snapshot_time) & (
            isnull("valid_to") | (col("valid_to") > snapshot_time)
        )
        return self.read().filter(is_effective).select(*_SPOT_KEYS, *SPOT_COLUMNS)

    def _rebuild(self, batch: str | None) -> None:
        if batch is None or self._periods.has_batch(batch):
            return
        table = self._periods
        new_events = self._events.inserted(batch)
        rebuild_keys = broadcast_if_small(materialize(self._known_or_busy(new_events)))
        rebuilt = periods(self._events.read(rebuild_keys))
        if table.exists():
            changes = diff_rows(table.read(rebuild_keys), rebuilt, table.keys)
        else:
            changes = rebuilt.withColumn(CHANGE_TYPE, lit("inserted"))
        # Most spots are new and have few events, so they only need the shuffle done for the write.
        remaining_events = table.gather(
            new_events.join(rebuild_keys, _SPOT_KEYS, "left_anti"),
            _SPOT_KEYS,
            new_events.count(),
        )
        inserts = _build_colocated_periods(remaining_events).withColumn(
            CHANGE_TYPE, lit("inserted")
        )
        table.merge(table.gather(changes).unionByName(inserts), batch)

    def _known_or_busy(self, new_events: DataFrame) -> DataFrame:
        """Return the keys of spots in the latest batch that have earlier events or are skewed."""
        new_counts = new_events.groupBy(*_SPOT_KEYS).agg(count("*").alias("new"))
        is_skewed = col("new") > MAX_SHORT_TIMELINE
        if not self._periods.exists():
            return new_counts.filter(is_skewed).select(*_SPOT_KEYS)
        stored_events = self._events.read(
            broadcast_if_small(new_events.select(*_SPOT_KEYS))
        )
        event_counts = (
            stored_events.groupBy(*_SPOT_KEYS).count().join(new_counts, _SPOT_KEYS)
        )
        return event_counts.filter(is_skewed | (col("count") > col("new"))).select(
            *_SPOT_KEYS
        )


def airing_history(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Update the history stored at ``output`` from both feeds and return it.

    The open periods match the spots returned by ``merge_airing_corrections``. Duplicates, unchanged
    re-sends and already superseded corrections do not start a period. A cancellation leaves a gap.
    """
    history = SpotHistory(spark, output or new_work_folder(spark, "spot-history"))
    feeds = [
        read_table(spark, data_dir, name) for name in ("airings", "airing_corrections")
    ]
    for period in split_arrival_periods(feeds, batches):
        history.update(*(feed.filter(period.holds) for feed in feeds), period.name)
    return history.read()
