"""Read input tables as streams, run streaming jobs, and replay stored tables through them."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mixprep.operators.arrivals import split_arrival_periods
from mixprep.session import default_settings, get_fixed_partition_count, new_work_folder
from mixprep.sources.keyed_table import KeyedTable
from mixprep.sources.tables import SCHEMAS, read_table

# Default configs for a job's query. They apply only if the session has not set them.
STREAM_DEFAULTS = {
    # Late rows are never dropped, so state grows with the key count and must stay off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting state rows for the progress report costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing makes micro-batches cheaper, but a restart has to replay the changelog.
# It benefits long-running queries, but not those that stop after every delivery.
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# The largest columns of the airing log. A replay copies them only for jobs that store them.
_DESCRIPTION_COLUMNS = ("network", "daypart", "program_title")


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that checkpoints under ``folder`` and resumes from that checkpoint."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(STREAM_DEFAULTS, availableNow=True).awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Keep processing new input in the background until the returned query is stopped."""
        return self._start(
            {**STREAM_DEFAULTS, _CHANGELOG_SETTING: "true"}, processingTime=interval
        )

    def _start(
        self, settings: Mapping[str, str], **trigger: bool | str
    ) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        defaults = {
            **settings,
            "spark.sql.shuffle.partitions": get_fixed_partition_count(self.spark),
        }
        with default_settings(self.spark, defaults):
            return writer.trigger(**trigger).start()


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``input_dir`` as a stream, using an input table's schema.

    With ``max_bytes_per_batch``, a backlog is split into micro-batches, oldest files first.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


def create_upsert_job(
    aggregate_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Create a job that upserts a streaming aggregate's changed rows into ``<folder>/table``."""
    table = KeyedTable(aggregate_df.sparkSession, f"{folder}/table", keys)
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: upsert_micro_batch(table, batch_df, batch_id)
    )
    return StreamJob(aggregate_df.sparkSession, folder, writer, table.read)


def upsert_micro_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert one micro-batch of a streaming aggregate exactly once."""
    if table.has_batch(str(batch_id)):
        # Spark commits state as a batch is consumed, so a retried batch must still be consumed.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_df, str(batch_id))


def replay_deliveries(
    feeds: Mapping[str, DataFrame],
    delivery_filters: Iterable[Column],
    job_factory: Callable[..., StreamJob],
) -> DataFrame:
    """Replay stored tables through a new job, one delivery at a time, and return the final result.

    The job stops after each delivery and restarts from its checkpoint for the next.

    Args:
        feeds: Input DataFrames by table name, in the order ``job_factory`` takes its streams.
        delivery_filters: One predicate per delivery, which selects its rows from every feed.
        job_factory: Builds the job from the input streams and a working folder.
    """
    spark = next(iter(feeds.values())).sparkSession
    folder = new_work_folder(spark, "stream")
    input_dirs = {name: f"{folder}/inbox/{name}" for name in feeds}
    job = None
    for delivery_filter in delivery_filters:
        for name, input_dir in input_dirs.items():
            feeds[name].filter(delivery_filter).write.mode("append").parquet(input_dir)
        job = job or job_factory(
            *(read_input_stream(spark, input_dirs[name], name) for name in feeds),
            folder,
        )
        job.catch_up()
    return job.result()


def replay_in_arrival_order(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    *table_names: str,
    without: Sequence[str] = _DESCRIPTION_COLUMNS,
) -> DataFrame:
    """Replay input tables in ``received_at`` order, dropping the columns listed in ``without``."""
    feeds = {
        name: read_table(spark, data_dir, name).drop(*without) for name in table_names
    }
    return replay_deliveries(
        feeds,
        (period.holds for period in split_arrival_periods(feeds.values())),
        job_factory,
    )
