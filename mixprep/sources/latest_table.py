"""A table of the latest version of each key that tolerates late-arriving and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, max_by, row_number

from mixprep.operators.joins import find_skewed_keys
from mixprep.sources.keyed_table import PARTITION_COLUMN, InsertOnlyTable, KeyedTable


class LatestVersionTable:
    """Stores the row with the highest ``order`` per key, with its version count in ``counter``.

    A deduplicated history table ensures that each version is counted once, even if it arrives in
    several batches. The history is bucketed by key and order, so hot keys do not cause skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: str,
        counter: str,
    ) -> None:
        version_keys = [*keys, order]
        self._versions = InsertOnlyTable(
            spark, f"{path}/versions", version_keys, bucket_by=version_keys
        )
        self._latest = KeyedTable(spark, f"{path}/table", keys)
        self._order, self._counter = order, counter

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Upsert a batch. Rows with the same key and order must be exact duplicates."""
        # First recover any batch that was interrupted between the two table writes.
        self._apply(self._versions.last_batch())
        self._versions.insert(rows, batch)
        self._apply(batch)

    def read(self) -> DataFrame:
        return self._latest.read()

    def _apply(self, batch: str | None) -> None:
        if batch is None or self._latest.has_batch(batch):
            return
        keys = self._latest.keys
        new_versions = self._versions.inserted(batch)
        counted_rows = new_versions.withColumn(self._counter, lit(1))
        version_count = F.sum(self._counter)
        # Pre-aggregate skewed keys map-side, since they have too many versions for one task.
        skewed_keys = broadcast(find_skewed_keys(new_versions, keys).select(*keys))
        latest_values = (
            max_by(name, self._order).alias(name)
            for name in new_versions.drop(*keys).columns
        )
        regular_rows, skewed_rows = (
            counted_rows.join(skewed_keys, keys, how) for how in ("anti", "semi")
        )
        candidates = regular_rows.unionByName(
            skewed_rows.groupBy(*keys).agg(
                *latest_values, version_count.alias(self._counter)
            )
        )
        if self._latest.exists():
            candidates = candidates.unionByName(
                self._latest.read_among(new_versions.select(*keys))
            )

        key_window = Window.partitionBy(*keys, PARTITION_COLUMN).orderBy(
            desc(self._order)
        )
        unbounded_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked_rows = self._latest.gather(
            candidates, keys, new_versions.count()
        ).withColumns(
            {
                self._counter: version_count.over(unbounded_window),
                "_rank": row_number().over(key_window),
            }
        )
        self._latest.upsert(ranked_rows.filter(col("_rank") == 1).drop("_rank"), batch)
