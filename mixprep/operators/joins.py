"""Salted and broadcast joins that stay parallel under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from mixprep.session import get_fixed_partition_count

# Session config key for the ``fits_broadcast`` size threshold, and its default in bytes.
BROADCAST_LIMIT_SETTING = "spark.mixprep.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Session config key for the maximum joined rows per key in one task, and its default.
ROWS_PER_SALT_SETTING = "spark.mixprep.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 250_000

# Only the most skewed keys are salted, which bounds the size of the broadcast key list. Any
# other key holds less than 1/10,000 of the rows and is joined without salting.
MAX_SALTED_KEYS = 10_000

# Approximate fan-out when a row is joined with every day of its series.
DAYS_PER_SERIES = 1_000


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether ``df`` is small enough to broadcast. It should be materialized or cached."""
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return size_fits_broadcast(df.sparkSession, size_bytes or 0)


def size_fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes ``fits_broadcast``."""
    return broadcast(df) if fits_broadcast(df) else df


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], partners: int = 1, at_most: float = math.inf
) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of ``salts`` each needs.

    ``partners`` is the approximate join fan-out per input row. ``at_most`` caps the input rows
    per salt, even if the session config allows more.
    """
    session_limit = (
        _get_int_setting(rows, ROWS_PER_SALT_SETTING, DEFAULT_ROWS_PER_SALT) // partners
    )
    rows_per_salt = max(min(session_limit, at_most), 1)
    return (
        rows.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("salts"))
        .filter(col("salts") > 1)
        .orderBy(desc("salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )


def with_salt(
    rows: DataFrame, skewed_keys: DataFrame, spread_by: Column | str
) -> DataFrame:
    """Add a ``salt`` by hashing ``spread_by``. Keys not in ``skewed_keys`` always get salt 0."""
    return _add_salt_column(
        rows, skewed_keys, pmod(xxhash64(spread_by), expr("coalesce(salts, 1)"))
    )


def explode_salts(rows: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Replicate each row once per ``salt`` of its key, as given by ``find_skewed_keys``."""
    return _add_salt_column(
        rows, skewed_keys, expr("explode(sequence(0, coalesce(salts, 1) - 1))")
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    partners: int = 1,
    at_most: float = math.inf,
    min_partitions: int | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Join on ``keys``, salting each hot key of ``skewed`` into task-sized buckets.

    Rows of ``other`` are replicated once per salt of their key, so unskewed keys add no overhead.

    Args:
        skewed: The side that may have a very large number of rows per key.
        other: The side with a bounded number of rows per key.
        keys: The join columns.
        spread_by: Hashed to assign salts, so it should vary within a key. It must be
            deterministic across task retries.
        how: ``"inner"``, ``"left"``, ``"left_semi"`` or ``"left_anti"``.
        partners: The approximate number of rows per key in ``other``.
        at_most: An additional cap on the rows per salt.
        min_partitions: The minimum partition count for the join, even if the session's is lower.
        details: Left-joined to the result on all shared columns, which include ``keys`` and
            ``spread_by``. Under ``joins_in_place`` this does not reshuffle the result.
    """
    skewed_keys = find_skewed_keys(skewed, keys, partners, at_most)
    salted_keys = [*keys, "salt"]
    # A fixed partition count stops Spark from coalescing small inputs whose join output is large.
    num_partitions = max(
        get_fixed_partition_count(skewed.sparkSession), min_partitions or 1
    )
    salted = with_salt(skewed, skewed_keys, spread_by).repartition(
        num_partitions, *salted_keys
    )
    replicated = explode_salts(other, skewed_keys).repartition(
        num_partitions, *salted_keys
    )
    joined = salted.join(replicated, salted_keys, how)
    if details is not None:
        salted_details = with_salt(details, skewed_keys, spread_by).repartition(
            num_partitions, *salted_keys
        )
        shared_columns = [
            name for name in salted_details.columns if name in joined.columns
        ]
        joined = joined.join(salted_details, shared_columns, "left")
    return joined.drop("salt")


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run ``salted_join`` on a materialized ``df``, capping salts at the average partition size."""
    avg_partition_rows = df.count() // get_fixed_partition_count(df.sparkSession)
    return salted_join(df, lookup, keys, spread_by, how, at_most=avg_partition_rows)


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join two materialized or cached tables that may both have skewed keys.

    Each side is salted by its own column in ``spread_by``, and each pair of left and right salts
    is joined in one task.
    """
    left_skewed_keys = find_skewed_keys(left, keys)
    right_skewed_keys = find_skewed_keys(right, keys)
    left = with_salt(left, left_skewed_keys, spread_by[0]).withColumnRenamed(
        "salt", "left_salt"
    )
    right = explode_salts(right, left_skewed_keys).withColumnRenamed(
        "salt", "left_salt"
    )
    salted_keys = [*keys, "left_salt", "salt"]
    num_partitions = get_fixed_partition_count(left.sparkSession)
    left = explode_salts(left, right_skewed_keys).repartition(
        num_partitions, *salted_keys
    )
    right = with_salt(right, right_skewed_keys, spread_by[1]).repartition(
        num_partitions, *salted_keys
    )
    return left.join(right, salted_keys).drop("left_salt", "salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` with a materialized or cached lookup table that has one row per key.

    Broadcasts the lookup table if it is small enough, to avoid shuffling ``rows``.
    Otherwise falls back to ``salted_join``.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)


def _add_salt_column(
    rows: DataFrame, skewed_keys: DataFrame, salt: Column
) -> DataFrame:
    keys = [name for name in skewed_keys.columns if name != "salts"]
    return (
        rows.join(broadcast(skewed_keys), keys, "left")
        .withColumn("salt", salt)
        .drop("salts")
    )


def _get_int_setting(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))
