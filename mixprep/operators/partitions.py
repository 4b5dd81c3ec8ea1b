"""Scale the shuffle partition count with input size to keep per-task memory bounded.

By default, Spark gives a task up to 64 MB of compressed shuffle data, or more if the session has
few partitions. Daily rows compress so well that grouping and sorting that much takes gigabytes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from mixprep.session import get_fixed_partition_count

# Session config key for the target input file bytes per task, and its default.
BYTES_PER_TASK_SETTING = "spark.mixprep.bytesPerTask"
DEFAULT_BYTES_PER_TASK = 8 * 1024 * 1024

# Upper bound on the task count, unless the session has more shuffle partitions.
MAX_TASKS = 10_000

# The size Spark reports for a source whose size is unknown.
_UNKNOWN_SIZE = 2**63 - 1


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Estimate a partition count from the source file sizes of ``dfs``, without running a job.

    Returns None if one task per core is enough, which Spark provides by default.
    """
    if any(df.isStreaming for df in dfs):
        return None
    spark = dfs[0].sparkSession
    sizes = [size for df in dfs for size in _get_source_sizes(df)]
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK))
    )
    estimate = math.ceil(
        sum(size for size in sizes if size != _UNKNOWN_SIZE) / bytes_per_task
    )
    if estimate <= spark.sparkContext.defaultParallelism:
        return None
    fixed_count = get_fixed_partition_count(spark)
    return min(
        max(estimate, fixed_count) if _UNKNOWN_SIZE in sizes else estimate,
        max(MAX_TASKS, fixed_count),
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], *source_dfs: DataFrame
) -> DataFrame:
    """Repartition a large ``df`` by ``keys`` ahead of an aggregation, window or join on them.

    The partition count comes from ``estimate_partition_count``. The output of ``materialize`` has
    no source files, so pass the ``source_dfs`` that its size scales with.
    """
    num_partitions = estimate_partition_count(*(source_dfs or [df]))
    return df.repartition(num_partitions, *keys) if num_partitions else df


def _get_source_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return [
        (
            source.relation().sizeInBytes()
            if source.nodeName() == "LogicalRelation"
            else _UNKNOWN_SIZE
        )
        for source in sources
    ]
