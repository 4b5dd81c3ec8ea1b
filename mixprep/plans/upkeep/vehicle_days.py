"""Deduplicate re-sent and restated vehicle reports to one row per advertiser and day."""

from pyspark.sql import DataFrame, SparkSession

from mixprep.operators.arrivals import DEFAULT_BATCHES, split_arrival_periods
from mixprep.session import new_work_folder
from mixprep.sources.latest_table import LatestVersionTable
from mixprep.sources.tables import read_table
from mixprep.vocabulary import ADVERTISER_KEY, VEHICLE_METRICS

_DAY_KEYS = (*ADVERTISER_KEY, "vehicle_date")


class VehicleDayTable(LatestVersionTable):
    """A table of the latest report and the report count for each advertiser and day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, _DAY_KEYS, order="vehicle_row_id", counter="report_count"
        )

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Upsert a batch of reports, dropping those with a null date."""
        dated_rows = rows.dropna(subset="vehicle_date")
        super().upsert(
            dated_rows.select(*_DAY_KEYS, "vehicle_row_id", *VEHICLE_METRICS), batch
        )


def upsert_vehicle_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the vehicle feed into a stored table in arrival order and return the table."""
    table = VehicleDayTable(spark, output or new_work_folder(spark, "vehicle-days"))
    reports = read_table(spark, data_dir, "vehicles")
    for period in split_arrival_periods([reports], batches):
        table.upsert(reports.filter(period.holds), period.name)
    return table.read()
