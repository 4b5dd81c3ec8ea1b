"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression dominates planning time for wide matrices.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_SETTINGS_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster size are left to ``spark-submit``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("mixprep").config(map=options).getOrCreate()


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages that Spark cannot or must not resize at runtime.

    Uses ``spark.sql.shuffle.partitions``, or the default parallelism if it is unset in local mode.
    """
    key = "spark.sql.shuffle.partitions"
    if _is_local_mode(spark) and spark.conf.get(key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(key))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not _is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="mixprep-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    with _SETTINGS_LOCK, _temporary_conf_defaults(spark, defaults):
        yield


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list many folders and read many small files per task.

    By default, Spark starts one listing task per folder and assumes a 4 MB open cost per file.
    """
    defaults = {
        _LISTING_PARALLELISM_SETTING: _default_listing_parallelism(spark),
        "spark.sql.files.openCostInBytes": 64 * 1024,
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    with _temporary_conf_defaults(spark, defaults):
        yield


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins skip the shuffle for inputs co-partitioned on a subset of the keys.

    By default, Spark reshuffles both sides on all join keys.
    """
    with _temporary_conf_defaults(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        yield


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap the session's file listing parallelism at a few tasks per core, unless already set."""
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, _default_listing_parallelism(spark)
        )


def _default_listing_parallelism(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
