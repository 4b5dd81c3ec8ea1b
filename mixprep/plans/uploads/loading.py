"""Load uploaded CSV files into typed tables and quarantine records that fail to parse.

Each load is a single write, partitioned by ``status``. The ``ok`` partition is the typed table. The
``bad`` and ``undated`` partitions form the quarantine, and only they retain the raw bytes. As a
result, lines are parsed once, the table and quarantine stay consistent, and a rerun replaces both.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    inline_outer,
    lit,
    struct,
    when,
)

from mixprep.session import materialize, new_work_folder
from mixprep.sources import uploads
from mixprep.sources.published import publish_table, read_published
from mixprep.sources.tables import read_table
from mixprep.sources.upload_folders import extract_folder_headers, read_upload_files
from mixprep.vocabulary import VEHICLES

_RAW_COLUMNS = ("file_charset", "line_bytes")


class LoadResult(NamedTuple):
    """The published output of a load job."""

    records: DataFrame

    @property
    def table(self) -> DataFrame:
        """Typed rows for the records that are valid and have a date."""
        return self.records.filter(col("status") == "ok").drop("status", *_RAW_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """Malformed and undated records, with their raw bytes."""
        quarantined = self.records.filter(col("status") != "ok")
        return quarantined.select("upload_id", "line_no", "status", *_RAW_COLUMNS)


def read_load_result(spark: SparkSession, output: str) -> LoadResult:
    """Read the latest load result published at ``output``."""
    return LoadResult(read_published(spark, output))


def load_airing_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all airing logs and return every record with its status and typed values."""
    result = _load_airings(read_table(spark, data_dir, "upload_lines"), output)
    return result.records.drop(*_RAW_COLUMNS)


def load_kpi_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all KPI files as one row per record and outcome, since outcome columns vary by file."""
    return _load_kpi(read_table(spark, data_dir, "upload_lines"), output).table


def load_vehicle_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all vehicle files as one row per record and vehicle."""
    return _load_vehicles(read_table(spark, data_dir, "upload_lines"), output).table


def load_upload_folders(
    spark: SparkSession, folder: str, output: str, charset: str | None = "UTF-8"
) -> dict[str, LoadResult]:
    """Load the files that ``read_upload_files`` finds under ``folder``; return results by kind.

    Each of the three file kinds is written to ``<output>/<kind>``. ``<output>/unreadable`` lists
    the skipped files with their reasons. The other files in those uploads are still loaded.
    """
    lines, unreadable = read_upload_files(spark, folder, charset)
    publish_table(unreadable, f"{output}/unreadable")
    loaders = {"airings": _load_airings, "kpi": _load_kpi, "vehicles": _load_vehicles}
    headers = extract_folder_headers(lines)
    return {
        kind: loader(lines, f"{output}/{kind}", headers)
        for kind, loader in loaders.items()
    }


def _load_airings(
    lines: DataFrame, output: str | None, headers: DataFrame | None = None
) -> LoadResult:
    return _publish_load(
        _parse_lines(lines, "airings", headers),
        list(uploads.LAYOUTS["airings"]),
        output,
    )


def _load_kpi(
    lines: DataFrame, output: str | None, headers: DataFrame | None = None
) -> LoadResult:
    is_ok = col("status") == "ok"
    outcome = explode_outer(when(is_ok, col("outcomes"))).alias("kpi_name", "kpi_value")
    records = _parse_lines(lines, "kpi", headers).select("*", outcome)
    records = records.filter(~is_ok | col("kpi_name").isNotNull())
    return _publish_load(records, ["kpi_name", "date", "kpi_value"], output)


def _load_vehicles(
    lines: DataFrame, output: str | None, headers: DataFrame | None = None
) -> LoadResult:
    vehicle_structs = [
        struct(
            lit(name).alias("vehicle"),
            col(f"{name}_spend").alias("spend"),
            col(f"{name}_impressions").alias("impressions"),
        )
        for name in VEHICLES
    ]
    per_vehicle = inline_outer(when(col("status") == "ok", array(*vehicle_structs)))
    records = _parse_lines(lines, "vehicles", headers).select("*", per_vehicle)
    return _publish_load(records, ["vehicle", "date", "spend", "impressions"], output)


def _parse_lines(
    lines: DataFrame, kind: str, precomputed_headers: DataFrame | None
) -> DataFrame:
    kind_filter = col("file_kind") == kind
    lines = lines.filter(kind_filter)
    headers = (
        materialize(uploads.file_headers(lines))
        if precomputed_headers is None
        else precomputed_headers.filter(kind_filter)
    )
    return uploads.parse_records(uploads.get_record_lines(lines, headers), kind)


def _publish_load(
    records: DataFrame, columns: list[str], output: str | None
) -> LoadResult:
    raw_columns = (
        when(col("status") != "ok", col(name)).alias(name) for name in _RAW_COLUMNS
    )
    output_records = records.select(
        "upload_id", "line_no", "status", *columns, *raw_columns
    )
    return LoadResult(
        publish_table(
            output_records,
            output or new_work_folder(records.sparkSession, "load"),
            "status",
        )
    )
