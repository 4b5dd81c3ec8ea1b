"""Transform each upload's three CSV files into one matrix file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    isnull,
    lit,
    min_by,
    when,
)

from mixprep.functions.airings import category_sums
from mixprep.operators.daily import outer_join_daily, union_tables
from mixprep.operators.matrix import ACTIVE_FLAGS, assemble_matrix
from mixprep.plans.uploads.validation import (
    validate_files,
    get_file_problems,
    aggregate_records_by_day,
)
from mixprep.session import materialize, new_work_folder
from mixprep.settings import MatrixSettings
from mixprep.sources import uploads
from mixprep.sources.matrix_files import write_matrix_files
from mixprep.sources.published import publish_table
from mixprep.sources.tables import read_table
from mixprep.sources.upload_folders import extract_folder_headers, read_upload_files
from mixprep.vocabulary import CATEGORIES, VEHICLES

UPLOAD_KEYS = ("upload_id",)


def build_upload_settings(
    preset: str, kpi: str = "Sales", measure: str = "cost", day_of_week: bool = True
) -> MatrixSettings:
    """Build settings for one matrix per upload. ``kpi`` is a column name in the KPI files."""
    return MatrixSettings(
        kpi.replace(" ", "_"), measure, day_of_week, preset, UPLOAD_KEYS
    )


def dense_matrix_from_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    kpi: str = "Sales",
    measure: str = "cost",
    day_of_week: bool = True,
) -> DataFrame:
    """Build each upload's zero-filled matrix in date order. See ``transform_uploads`` for outputs."""
    settings = build_upload_settings("dense", kpi, measure, day_of_week)
    return transform_uploads(
        read_table(spark, data_dir, "upload_lines"), settings, output
    )


def sparse_matrix_from_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    kpi: str = "Sales",
    measure: str = "cost",
    day_of_week: bool = True,
) -> DataFrame:
    """Build each upload's sparse matrix in the row order of its KPI file.

    The matrix starts at the KPI record whose date matches the first dated record in the airing log.
    An upload without such a record is rejected. See ``transform_uploads`` for outputs.
    """
    settings = build_upload_settings("sparse", kpi, measure, day_of_week)
    return transform_uploads(
        read_table(spark, data_dir, "upload_lines"), settings, output
    )


def transform_upload_folders(
    spark: SparkSession,
    folder: str,
    settings: MatrixSettings,
    output: str,
    charset: str | None = "UTF-8",
) -> DataFrame:
    """Run ``transform_uploads`` on the files that ``read_upload_files`` finds under ``folder``."""
    lines, unreadable = read_upload_files(spark, folder, charset)
    return transform_uploads(
        lines, settings, output, unreadable, extract_folder_headers(lines)
    )


def transform_uploads(
    lines: DataFrame,
    settings: MatrixSettings,
    output: str | None = None,
    unreadable: DataFrame | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Build, write and return the matrix for every valid upload in ``lines``.

    Writes one CSV file per upload to ``<output>/matrices``. An upload with an invalid or
    ``unreadable`` file is rejected entirely, without affecting the others, and the reason is written
    to ``<output>/rejected``. A rerun replaces both outputs. Pass ``headers`` to reuse an already
    materialized ``file_headers`` result for ``lines``.
    """
    output = output or new_work_folder(lines.sparkSession, "upload-matrices")
    if headers is None:
        headers = materialize(uploads.file_headers(lines))
    daily_stats = materialize(
        aggregate_records_by_day(lines, headers, matrix_aggregates(settings))
    )

    checks = validate_files(
        headers,
        daily_stats,
        uploads.get_required_headers(settings.kpi, settings.measure),
    )
    problems = [get_file_problems(checks, unreadable)]
    if not settings.dense:
        problems.append(find_anchor_problems(headers, daily_stats))
    rejected = publish_table(union_tables(problems), f"{output}/rejected")

    matrix_inputs = to_matrix_inputs(
        daily_stats.join(rejected, list(UPLOAD_KEYS), "left_anti")
    )
    matrix = materialize(
        assemble_matrix(matrix_inputs, settings, in_feed_order=not settings.dense)
    )
    write_matrix_files(matrix, f"{output}/matrices", UPLOAD_KEYS)
    return matrix.drop(*ACTIVE_FLAGS)


def matrix_aggregates(settings: MatrixSettings) -> list[Column]:
    """Return the aggregates that ``aggregate_records_by_day`` must compute for a matrix."""
    return [
        *category_sums(settings.measure, strict_flags=not settings.dense),
        F.max(col("outcomes")[settings.kpi]).alias("kpi"),
        *(F.max(settings.vehicle_column(name)).alias(name) for name in VEHICLES),
    ]


def to_matrix_inputs(
    daily_stats: DataFrame,
    tv_columns: tuple[str, ...] = CATEGORIES,
    vehicle_columns: tuple[str, ...] = VEHICLES,
) -> DataFrame:
    """Reshape ``aggregate_records_by_day`` output to the ``join_matrix_inputs`` schema.

    Line numbers are used as positions.
    """

    def select_kind(kind: str, metric_columns: tuple[str, ...]) -> DataFrame:
        dated_rows = daily_stats.filter(
            (col("file_kind") == kind) & col("date").isNotNull()
        )
        return dated_rows.select(*UPLOAD_KEYS, "date", *metric_columns, "first_line")

    return outer_join_daily(
        UPLOAD_KEYS,
        airings=select_kind("airings", tv_columns).withColumnRenamed(
            "first_line", "airing_position"
        ),
        kpi=select_kind("kpi", ("kpi",)).withColumnRenamed(
            "first_line", "kpi_position"
        ),
        vehicles=select_kind("vehicles", vehicle_columns).drop("first_line"),
    )


def find_anchor_problems(files: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Return the ``files`` that leave a file-ordered matrix without an anchor (starting) row.

    Reports airing logs with no dated record, and KPI files with no record for the date of the
    log's first dated record. Missing files are not reported.
    """
    kind, date = col("file_kind"), col("date")
    airing_line = when((kind == "airings") & date.isNotNull(), col("first_line"))
    anchors = (
        union_tables([files.select(*uploads.FILE_KEYS), daily_stats])
        .groupBy(*UPLOAD_KEYS)
        .agg(
            min_by(date, airing_line).alias("anchor"),
            collect_list(when(kind == "kpi", date)).alias("reported"),
            explode(collect_set(kind)).alias("file_kind"),
        )
    )
    unmatched_reason = concat_ws(
        " ", lit("no record for the first airing's date,"), "anchor"
    )
    reason = when((kind == "airings") & isnull("anchor"), "no record has a date").when(
        (kind == "kpi") & ~array_contains("reported", col("anchor")), unmatched_reason
    )
    return anchors.select(*uploads.FILE_KEYS, reason.alias("reason")).dropna()
