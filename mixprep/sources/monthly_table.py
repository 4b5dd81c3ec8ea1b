"""A table partitioned by month that supports overwriting individual partitions."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from mixprep.operators.daily import union_tables
from mixprep.sources.published import PublishedFolder, Version


class MonthlyTable:
    """A table partitioned by ``month_start``.

    The manifest maps each version to its months. A single atomic commit therefore both stores
    months and marks them as finished, and a month can be overwritten without affecting the others.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._folder = PublishedFolder(spark, path)
        self._schema = schema

    def write(self, rows: DataFrame, months: Collection[dt.date]) -> None:
        """Overwrite exactly the given ``months`` with the matching ``rows``."""
        target_months = sorted(month.isoformat() for month in months)

        def build_metadata(version: Version) -> dict:
            retained_parts = {
                name: sorted({*part_months} - {*target_months})
                for name, part_months in self._parts().items()
            }
            parts = retained_parts | {version.name: target_months}
            return {
                "parts": {
                    name: part_months
                    for name, part_months in parts.items()
                    if part_months
                }
            }

        target_rows = rows.filter(_is_in_months(target_months)).hint(
            "rebalance", "month_start"
        )
        self._folder.publish_rows(
            target_rows,
            f"{target_months[0]}..{target_months[-1]}",
            ["month_start"],
            build_metadata,
        )

    def finished_months(self) -> set[dt.date]:
        return {
            dt.date.fromisoformat(month)
            for part_months in self._parts().values()
            for month in part_months
        }

    def read(self) -> DataFrame:
        """Read the latest version of every finished month."""
        parts = [
            self._folder.read_rows([name]).filter(_is_in_months(part_months))
            for name, part_months in self._parts().items()
        ]
        return (
            union_tables(parts)
            if parts
            else self._spark.createDataFrame([], self._schema)
        )

    def _parts(self) -> dict[str, list[str]]:
        return self._folder.manifest().get("parts", {})


def _is_in_months(months: Collection[str]) -> Column:
    return col("month_start").isin([lit(month).cast("date") for month in months])
