"""Export one matrix file per series for the regression stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, min_by

from mixprep.functions.numbers import sum_money
from mixprep.operators.matrix import FeedOrder, assemble_matrix, join_matrix_inputs
from mixprep.plans.matrices.from_feeds import COST_AND_SALES_SETTINGS, join_daily_feeds
from mixprep.session import new_work_folder
from mixprep.settings import MatrixSettings
from mixprep.sources.matrix_files import read_matrix_files, write_matrix_files
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, MONEY_TOTAL_TYPE


def build_matrix_files(
    airings: DataFrame,
    kpi: DataFrame,
    vehicles: DataFrame,
    settings: MatrixSettings,
    output: str,
    order: FeedOrder | None = None,
) -> str:
    """Publish the ``build_matrix`` result as one CSV file per series and return the folder path."""
    daily_df = join_matrix_inputs(airings, kpi, vehicles, settings, order)
    matrix = assemble_matrix(daily_df, settings, in_feed_order=order is not None)
    return write_matrix_files(matrix, output, settings.by)


def export_matrix_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one CSV per advertiser, with only its active vehicles, and return an export summary.

    The summary is computed by reading the files back. It lists each file's header, row count, first
    and last date, and control totals for national TV and the KPI.
    """
    output = output or new_work_folder(spark, "matrix-files")
    matrix = assemble_matrix(
        join_daily_feeds(read_feeds(spark, data_dir)), COST_AND_SALES_SETTINGS
    )
    write_matrix_files(matrix, output, ADVERTISER_KEY)

    fields = col("fields")
    date = fields["Date"].cast("date")
    return (
        read_matrix_files(spark, output, ADVERTISER_KEY)
        .groupBy(col("advertiser_id").cast("bigint").alias("advertiser_id"), "header")
        .agg(
            count("*").alias("row_count"),
            min_by(date, "position").alias("first_date"),
            max_by(date, "position").alias("last_date"),
            sum_money(fields["National_Raw"].cast(MONEY_TOTAL_TYPE)).alias(
                "national_total"
            ),
            sum_money(fields["KPI_Raw"].cast(MONEY_TOTAL_TYPE)).alias("kpi_total"),
        )
    )
