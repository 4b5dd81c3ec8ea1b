"""Schemas and readers for the input tables, each a ``<table>.parquet`` file or folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_SPOT_SCHEMA = """
    advertiser_id bigint, airing_date date, airing_cost decimal(18,2),
    airing_estimated_value decimal(18,2), impressions bigint, local_cover_up int,
    program_analysis int, placement_type string, ad_length int
"""

SCHEMAS = {
    "airings": f"""
        airing_id bigint, {_SPOT_SCHEMA}, network string, daypart string, program_title string,
        received_at timestamp_ntz
    """,
    "airing_corrections": f"""
        correction_id bigint, airing_id bigint, change_type string, {_SPOT_SCHEMA},
        received_at timestamp_ntz
    """,
    "kpi": """
        kpi_row_id bigint, advertiser_id bigint, kpi_date date, sales decimal(18,2),
        visits bigint, leads double, received_at timestamp_ntz
    """,
    "vehicles": """
        vehicle_row_id bigint, advertiser_id bigint, vehicle_date date,
        vod_spend decimal(18,2), vod_impressions bigint,
        ott_spend decimal(18,2), ott_impressions bigint,
        hulu_spend decimal(18,2), hulu_impressions bigint,
        other_tv_spend decimal(18,2), other_tv_impressions bigint,
        received_at timestamp_ntz
    """,
    "model_runs": """
        run_id bigint, advertiser_id bigint, config_json string, requested_at timestamp_ntz
    """,
    "upload_lines": """
        upload_id bigint, file_kind string, line_no bigint, file_charset string, line_bytes binary
    """,
}


class Feeds(NamedTuple):
    """The three raw input feeds of a matrix, including duplicates and restatements."""

    airings: DataFrame
    kpi: DataFrame
    vehicles: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the airing log, the KPI feed and the vehicle feed."""
    return Feeds(*(read_table(spark, data_dir, name) for name in Feeds._fields))
