"""Build matrix files from upload folders, using each folder's config file for its settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    translate,
    try_element_at,
    when,
)

from mixprep.functions.configs import parse_config_settings
from mixprep.operators.daily import union_tables
from mixprep.operators.matrix import ACTIVE_FLAGS
from mixprep.plans.matrices.runs import (
    OPTIONAL_WEEKDAYS,
    build_matrix_for_measure,
    tv_measure_aggregates,
)
from mixprep.plans.uploads.matrices import (
    UPLOAD_KEYS,
    find_anchor_problems,
    to_matrix_inputs,
)
from mixprep.plans.uploads.validation import (
    validate_files,
    get_file_problems,
    aggregate_records_by_day,
)
from mixprep.session import materialize
from mixprep.sources import uploads
from mixprep.sources.matrix_files import write_matrix_files
from mixprep.sources.published import publish_table
from mixprep.sources.upload_folders import (
    extract_folder_headers,
    read_upload_configs,
    read_upload_files,
)
from mixprep.vocabulary import CATEGORIES, MEASURE_SUFFIXES, VEHICLE_METRICS, WEEKDAYS

_TV_METRIC_COLUMNS = tuple(
    f"{name}_{suffix}" for name in CATEGORIES for suffix in MEASURE_SUFFIXES.values()
)


def transform_configured_folders(
    spark: SparkSession, folder: str, output: str, charset: str | None = None
) -> DataFrame:
    """Build, write and return the sparse matrix for every upload in ``folder`` and its subfolders.

    An upload's config file can set the measure, the outcome column of its KPI file, and whether to
    include weekday columns. Defaults apply if there is no config file. Rows follow the KPI file's
    order, and numbers may use scientific notation. Each file is decoded with its declared charset,
    falling back to ``charset``; see ``read_upload_files``.

    ``<output>/matrices/manifest.json`` points to each upload's current CSV file. An upload with an
    invalid config, an invalid file or two files of the same kind is rejected without affecting the
    others, and the reason is written to ``<output>/rejected``.
    """
    lines, unreadable = read_upload_files(spark, folder, charset)
    headers = extract_folder_headers(lines)
    settings = materialize(_settings(read_upload_configs(spark, folder), headers))
    headers = headers.join(settings, list(UPLOAD_KEYS))
    aggregates = [
        *tv_measure_aggregates(),
        F.max(try_element_at("outcomes", "kpi_name")).alias("kpi"),
        *(F.max(name).alias(name) for name in VEHICLE_METRICS),
    ]
    daily_stats = materialize(
        aggregate_records_by_day(
            lines, headers, aggregates, exponents=True, carried=["kpi_name"]
        )
    )

    checks = validate_files(headers, daily_stats, _required_header_columns())
    problems = [
        settings.select(*UPLOAD_KEYS, lit("config").alias("file_kind"), "reason"),
        get_file_problems(checks, unreadable),
        find_anchor_problems(headers, daily_stats),
    ]
    rejected = publish_table(
        union_tables(problems).dropna(subset="reason"), f"{output}/rejected"
    )

    accepted = settings.join(rejected, list(UPLOAD_KEYS), "left_anti")
    matrix_inputs = to_matrix_inputs(
        daily_stats, _TV_METRIC_COLUMNS, VEHICLE_METRICS
    ).join(accepted, list(UPLOAD_KEYS))
    setting_columns = ("measure", "kpi_name")
    matrix = build_matrix_for_measure(
        matrix_inputs,
        (*UPLOAD_KEYS, *setting_columns, "day_of_week"),
        in_feed_order=True,
    )
    weekday_columns = {day: when(col("day_of_week"), col(day)) for day in WEEKDAYS}
    matrix = materialize(matrix.withColumns(weekday_columns).drop("day_of_week"))
    write_matrix_files(
        matrix.drop(*setting_columns),
        f"{output}/matrices",
        UPLOAD_KEYS,
        OPTIONAL_WEEKDAYS,
    )
    leading_columns = (*UPLOAD_KEYS, "row_index", *setting_columns)
    return matrix.select(
        *leading_columns, *matrix.drop(*leading_columns, *ACTIVE_FLAGS).columns
    )


def _settings(configs: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each upload's settings, with a ``reason`` if its config is invalid."""
    outcomes = when(col("file_kind") == "kpi", array_remove("headings", "Date"))
    parsed = (
        union_tables([configs, headers])
        .groupBy(*UPLOAD_KEYS)
        .agg(
            coalesce(F.max("config_json"), lit("{}")).alias("text"),
            count("config_json").alias("files"),
            F.max(outcomes).alias("outcomes"),
        )
        .withColumn("config", parse_config_settings(col("text")))
    )
    kpi_name = translate("config.kpi_name", " ", "_")
    is_outcome = array_contains("outcomes", kpi_name).eqNullSafe(True)
    reason = (
        when(col("files") > 1, "there are several config files")
        .when(isnull("config"), "it is not a JSON object")
        .when(
            ~is_outcome,
            concat_ws(" ", lit("the KPI file has no such outcome:"), kpi_name),
        )
    )
    setting_columns = "config.measure", kpi_name.alias("kpi_name"), "config.day_of_week"
    return parsed.select(*UPLOAD_KEYS, *setting_columns, reason.alias("reason"))


def _required_header_columns() -> dict[str, Column]:
    """Return the required headers per file kind, based on each upload's settings.

    The airing log always requires the cost columns.
    """
    cost_headers, audience_headers = (
        uploads.get_required_headers(measure=measure) for measure in MEASURE_SUFFIXES
    )
    audience_headers["airings"] += cost_headers["airings"]
    is_cost = col("measure").eqNullSafe("cost")
    required_headers = {
        kind: when(is_cost, lit(cost_headers[kind])).otherwise(
            lit(audience_headers[kind])
        )
        for kind in cost_headers
    }
    return required_headers | {"kpi": lit(["Date"])}
