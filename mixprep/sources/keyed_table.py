"""Keyed tables whose maintenance cost scales with batch size rather than table size."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from mixprep.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    size_fits_broadcast,
)
from mixprep.operators.key_ranges import build_range_filter
from mixprep.session import get_fixed_partition_count, materialize
from mixprep.sources.published import (
    FULL_VERSION_LABEL,
    PublishedFolder,
    Version,
    batch_label,
)

CHANGE_TYPE = "change_type"

# The column added by ``KeyedTable.gather``, and the approximate maximum rows per value of it.
PARTITION_COLUMN = "_part"
ROWS_PER_PART = 500_000

# Session config for a new table's bucket count. Defaults to one bucket per shuffle partition, up
# to the cap below. Buckets are split into files by size, so large tables do not need more.
BUCKETS_SETTING = "spark.mixprep.tableBuckets"
MAX_DEFAULT_BUCKETS = 64

_BUCKET = "bucket_number"
_SEQUENCE = "_sequence"
_CHANGE = "_change"

# Maps each bucket to its layers as (version name, size in bytes), oldest first.
Layers = Mapping[int, Sequence[tuple[str, int]]]


class KeyedTable:
    """A hash-bucketed, merge-on-read Parquet table with one row per key.

    Each batch writes only its changed rows, sorted by key, as a new layer in the affected buckets.
    Lookups prune buckets and, for integer keys, use Parquet statistics to skip pages.

    Batches are atomic and idempotent by name, so a job can retry one after a failure. Once a bucket
    has ``compact_after`` layers, it is compacted from the oldest layer that is no larger than all
    newer ones combined. A large layer is thus rewritten only after as much data has changed.

    Keys must be non-null. ``bucket_by`` is the subset used for lookups, by default the first key.
    A lookup in a ``clustered`` table scans each layer once and repartitions by ``bucket_by`` for
    downstream windows. Use it for tables with few rows per value, such as one row per series day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        compact_after: int = 16,
        clustered: bool = False,
    ) -> None:
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys[:1])
        self._spark = spark
        self._folder = PublishedFolder(spark, path)
        self._compact_after = max(compact_after, 2)
        self._clustered = clustered

    def exists(self) -> bool:
        return bool(self._folder.manifest())

    def has_batch(self, batch: str) -> bool:
        return self._folder.batch_version(batch) is not None

    def last_batch(self) -> str | None:
        return self._folder.last_batch()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._add_layer(
            rows.withColumn(_CHANGE, lit("inserted")), FULL_VERSION_LABEL, {}
        )

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Insert or update ``rows``, which must contain at most one row per key."""
        self._apply(rows.withColumn(_CHANGE, lit("upserted")), batch)

    def merge(self, changes: DataFrame, batch: str) -> None:
        """Like ``upsert``, but a row whose ``change_type`` is ``deleted`` removes its key."""
        self._apply(changes.withColumnRenamed(CHANGE_TYPE, _CHANGE), batch)

    def gather(
        self, rows: DataFrame, colocate_by: Sequence[str] = (), row_count: int = 0
    ) -> DataFrame:
        """Repartition ``rows`` and add ``PARTITION_COLUMN``, so that the write skips its shuffle.

        Rows with equal ``colocate_by`` values share a partition, so a window over those columns and
        ``PARTITION_COLUMN`` needs no extra shuffle. ``colocate_by`` must include ``bucket_by``.
        When it is given, ``row_count`` is the estimated input size, used to size the partitions.
        """
        if not colocate_by:
            return _repartition_by_bucket(
                rows.withColumn(PARTITION_COLUMN, self._bucket())
            )
        num_buckets = self._bucket_count()
        splits_per_bucket = row_count // (num_buckets * ROWS_PER_PART) + 1
        partition_id = self._bucket() * splits_per_bucket + pmod(
            F.hash(*colocate_by), splits_per_bucket
        )
        return rows.withColumn(PARTITION_COLUMN, partition_id).repartitionById(
            num_buckets * splits_per_bucket, PARTITION_COLUMN
        )

    def changes(self, batch: str) -> DataFrame:
        """Return the rows changed by ``batch``, with their ``change_type``."""
        return self._rows_of(batch).withColumnRenamed(_CHANGE, CHANGE_TYPE)

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that later batches do not affect.

        ``lookup_keys`` filters on ``bucket_by`` and optionally other keys. Only matching buckets
        are scanned, and if it has a broadcast hint, only matching rows are shuffled.
        """
        layers = self._layers()
        if lookup_keys is None:
            return self._current_rows(layers, None).drop(_CHANGE, _SEQUENCE)
        target_buckets, range_filter = self._whereabouts(lookup_keys)
        layers = {
            bucket: stack
            for bucket, stack in layers.items()
            if bucket in target_buckets
        }
        return (
            self._current_rows(layers, lookup_keys)
            .filter(range_filter)
            .drop(_CHANGE, _SEQUENCE)
        )

    def read_among(self, candidate_keys: DataFrame) -> DataFrame:
        """Like ``read``, for a key set of any size that may have duplicates or mostly absent keys.

        A set too large to broadcast is first reduced to the existing keys by a key-only semi join.
        """
        if fits_broadcast(candidate_keys):
            return self.read(broadcast(candidate_keys))
        target_buckets, range_filter = self._whereabouts(candidate_keys)
        layers = {
            bucket: stack
            for bucket, stack in self._layers().items()
            if bucket in target_buckets
        }
        existing_keys = (
            self._scan(layers, candidate_keys)
            .filter(range_filter)
            .select(*candidate_keys.columns)
        )
        return self.read(broadcast_if_small(materialize(existing_keys.distinct())))

    def _whereabouts(self, lookup_keys: DataFrame) -> tuple[set[int], Column]:
        """Return the buckets of ``lookup_keys`` and a key range filter for predicate pushdown."""
        key_column = self._bucket_by[0]
        aggregates = (
            collect_set(self._bucket()),
            F.min(key_column),
            F.max(key_column),
            count("*"),
        )
        buckets, *key_stats = lookup_keys.agg(*aggregates).first()
        is_integer = type(key_stats[0]) is int
        return set(buckets), (
            build_range_filter(lookup_keys, key_column, *key_stats)
            if is_integer
            else lit(True)
        )

    def _apply(self, changes: DataFrame, batch: str) -> None:
        if not self.has_batch(batch):
            self._compact()
            self._add_layer(changes, batch_label(batch), self._layers())

    def _rows_of(self, batch: str) -> DataFrame:
        return self._folder.read_rows([self._folder.batch_version(batch)]).drop(
            _BUCKET, _SEQUENCE
        )

    def _current_rows(self, layers: Layers, lookup_keys: DataFrame | None) -> DataFrame:
        if lookup_keys is not None and self._clustered:
            rows = self._scan(layers, lookup_keys).repartition(*self._bucket_by)
            return self._newest(rows).filter(col(_CHANGE) != "deleted")
        if (
            lookup_keys is None
            and (changed_keys := self._few_changed_keys(layers)) is not None
        ):
            rows = self._scan(layers)
            unchanged_rows, changed_rows = (
                rows.join(changed_keys, self.keys, how) for how in ("anti", "semi")
            )
            current_rows = (
                self._newest(changed_rows)
                .unionByName(unchanged_rows)
                .select(*rows.columns)
            )
            return current_rows.filter(col(_CHANGE) != "deleted")
        rows = self._scan(
            {bucket: stack[:1] for bucket, stack in layers.items()}, lookup_keys
        )
        if any(len(stack) > 1 for stack in layers.values()):
            delta_rows = self._scan(
                {bucket: stack[1:] for bucket, stack in layers.items()}, lookup_keys
            )
            rows = self._newest(delta_rows).unionByName(
                rows.join(delta_rows, self.keys, "left_anti")
            )
        return rows.filter(col(_CHANGE) != "deleted")

    def _few_changed_keys(self, layers: Layers) -> DataFrame | None:
        """Return the keys in multiple layers if they fit a broadcast but the delta layers do not.

        This is typical of insert-heavy batches. Only rows with these keys then need a shuffle.
        """
        delta_bytes = sum(size for stack in layers.values() for _, size in stack[1:])
        if not delta_bytes or size_fits_broadcast(self._spark, delta_bytes):
            return None
        layer_counts = (
            self._scan(layers).groupBy(*self.keys).agg(count("*").alias("_layers"))
        )
        changed_keys = materialize(
            layer_counts.filter(col("_layers") > 1).select(*self.keys)
        )
        return broadcast(changed_keys) if fits_broadcast(changed_keys) else None

    def _newest(self, rows: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_SEQUENCE))
        )
        return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")

    def _scan(self, layers: Layers, lookup_keys: DataFrame | None = None) -> DataFrame:
        partition_paths = (
            f"{name}/{_BUCKET}={bucket}"
            for bucket in layers
            for name, _ in layers[bucket]
        )
        rows = self._folder.read_rows(partition_paths).drop(_BUCKET)
        return (
            rows
            if lookup_keys is None
            else rows.join(lookup_keys, lookup_keys.columns, "left_semi")
        )

    def _compact(self) -> None:
        layers = self._layers()
        start_indexes = {
            bucket: _find_compaction_start([size for _, size in stack])
            for bucket, stack in layers.items()
            if len(stack) >= self._compact_after
        }
        if start_indexes:
            merged_rows = self._newest(
                self._scan({b: layers[b][start:] for b, start in start_indexes.items()})
            )
            # Tombstones are needed only while an older layer may still contain the key.
            is_fully_compacted = self._bucket().isin(
                [bucket for bucket, start in start_indexes.items() if start == 0]
            )
            retained_rows = merged_rows.filter(
                ~is_fully_compacted | (col(_CHANGE) != "deleted")
            )
            self._add_layer(
                retained_rows,
                "compacted",
                {b: layers[b][: start_indexes.get(b)] for b in layers},
            )

    def _add_layer(self, rows: DataFrame, label: str, retained_layers: Layers) -> None:
        sequence = self._folder.current().number if self.exists() else 0
        if self.keys and PARTITION_COLUMN not in rows.columns:
            rows = self.gather(rows)
        rows = rows.drop(PARTITION_COLUMN).withColumns(
            {_SEQUENCE: lit(sequence), _BUCKET: self._bucket()}
        )
        num_buckets = self._bucket_count()
        files = self._folder.files

        def build_metadata(version: Version) -> dict:
            parts = defaultdict(dict)
            for bucket, stack in retained_layers.items():
                for name, size in stack:
                    parts[name][bucket] = size
            for name in files.names(f"{version.name}/{_BUCKET}=*"):
                parts[version.name][name.rpartition("=")[2]] = files.size(name)
            return {"buckets": num_buckets, "parts": parts}

        if self.keys:
            rows = rows.sortWithinPartitions(_BUCKET, *self.keys)
        self._folder.publish_rows(
            rows, label, [_BUCKET], build_metadata, compression="zstd"
        )

    def _layers(self) -> Layers:
        layers = defaultdict(list)
        for name, sizes in sorted(self._folder.manifest().get("parts", {}).items()):
            for bucket, size in sizes.items():
                layers[int(bucket)].append((name, size))
        return layers

    def _bucket(self) -> Column:
        if not self.keys:
            return lit(0)
        # Cast to string so that the hash does not depend on the lookup key's integer type.
        key_hash = xxhash64(*(col(name).cast("string") for name in self._bucket_by))
        return pmod(key_hash, self._bucket_count()).cast("int")

    def _bucket_count(self) -> int:
        default_count = min(get_fixed_partition_count(self._spark), MAX_DEFAULT_BUCKETS)
        configured_count = self._spark.conf.get(BUCKETS_SETTING, None) or default_count
        return int(self._folder.manifest().get("buckets", configured_count))


class BatchLog(KeyedTable):
    """An append-only table. The optional ``keys`` are used only for lookups.

    Batches are compacted like any other layers, so reads open few layers regardless of batch count.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = (), **layout
    ) -> None:
        super().__init__(spark, path, keys, **layout)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append ``rows``, unless a batch with this name is already committed."""
        self.upsert(rows, batch)

    def _current_rows(self, layers: Layers, lookup_keys: DataFrame | None) -> DataFrame:
        return self._scan(layers, lookup_keys)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return rows


class InsertOnlyTable(BatchLog):
    """An append-only table that deduplicates by key, within and across batches."""

    def insert(self, rows: DataFrame, batch: str) -> DataFrame:
        """Insert and return the rows with new keys. Rows that share a key must be exact duplicates.

        Replaying a batch returns the rows it originally inserted. ``rows`` is evaluated more than
        once, so it should be materialized or cached.
        """
        if not self.has_batch(batch):
            new_rows = rows
            if self.exists():
                existing_rows = self.read(broadcast_if_small(rows.select(*self.keys)))
                existing_keys = broadcast_if_small(
                    materialize(existing_rows.select(*self.keys))
                )
                new_rows = rows.join(existing_keys, self.keys, "left_anti")
            row_number = F.row_number().over(
                Window.partitionBy(*self.keys, PARTITION_COLUMN).orderBy(*self.keys)
            )
            numbered_rows = self.gather(new_rows, self.keys, rows.count()).withColumn(
                "_copy", row_number
            )
            self.upsert(
                numbered_rows.filter(col("_copy") == 1).select(
                    *rows.columns, PARTITION_COLUMN
                ),
                batch,
            )
        return self.inserted(batch)

    def inserted(self, batch: str) -> DataFrame:
        """Return the rows inserted by ``batch``."""
        return self._rows_of(batch).drop(_CHANGE)


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``inserted``, ``updated`` and ``deleted`` rows from ``old_df`` to ``new_df``.

    Deleted rows carry their old values; inserted and updated rows carry their new values.
    """
    values = struct(*(name for name in new_df.columns if name not in keys))
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        old_df.select(*keys, values.alias("before"))
        .join(new_df.select(*keys, values.alias("after")), list(keys), "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *keys, coalesce(after, before).alias("row"), change_type.alias(CHANGE_TYPE)
        )
        .select(*keys, "row.*", CHANGE_TYPE)
    )


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest layer that is no larger than all newer layers combined.

    Falls back to the second-to-last layer.
    """
    candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
    return next(candidates, len(sizes) - 2)


def _repartition_by_bucket(rows: DataFrame) -> DataFrame:
    """Repartition by bucket so that a batch writes few files. AQE splits large buckets.

    Stateful streams run without AQE and cannot split them, but their buckets hold one row per
    series and day, so their size is bounded by the date range.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", PARTITION_COLUMN)
    return rows.repartitionById(
        get_fixed_partition_count(rows.sparkSession), PARTITION_COLUMN
    )
