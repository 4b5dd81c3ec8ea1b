"""Process queued matrix requests using the settings in each request's JSON config."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from mixprep.functions.airings import category_sums
from mixprep.functions.configs import parse_config_settings
from mixprep.functions.numbers import finite_or_null
from mixprep.operators.daily import (
    current_kpi,
    get_latest_vehicles,
    outer_join_daily,
    group_by_day,
)
from mixprep.operators.joins import DAYS_PER_SERIES, salted_join
from mixprep.operators.matrix import LAYOUT_COLUMNS, assemble_matrix
from mixprep.operators.partitions import estimate_partition_count, repartition_by_size
from mixprep.session import materialize, new_work_folder
from mixprep.settings import MatrixSettings
from mixprep.sources.matrix_files import write_matrix_files
from mixprep.sources.published import publish_table
from mixprep.sources.tables import Feeds, read_feeds, read_table
from mixprep.vocabulary import (
    ADVERTISER_KEY,
    CATEGORIES,
    CHANNELS,
    MEASURE_SUFFIXES,
    VEHICLES,
    WEEKDAYS,
)

# Valid KPI names for a request.
KPI_NAMES = ("Sales", "Visits", "Leads")

# For ``write_matrix_files``: write weekday columns only if the series has non-null values in them.
OPTIONAL_WEEKDAYS = {day: f"{day} IS NOT NULL" for day in WEEKDAYS}

# Runs that match on these columns have the same matrix values.
_VARIANT_KEYS = (*ADVERTISER_KEY, "measure", "kpi_name")


def resolve_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's settings, applying defaults for missing config values.

    ``status`` is ``bad_config`` if the config is not a strictly valid JSON object, ``bad_kpi`` if
    it names no known KPI, and ``ok`` otherwise. Any measure other than ``impressions`` means cost.
    """
    config = parse_config_settings(col("config_json"))
    runs = read_table(spark, data_dir, "model_runs").withColumn("config", config)
    kpi_name = when(col("config.kpi_name").isin(*KPI_NAMES), col("config.kpi_name"))
    status = when(isnull("config"), "bad_config").when(kpi_name.isNull(), "bad_kpi")
    return runs.select(
        "run_id",
        *ADVERTISER_KEY,
        status.otherwise("ok").alias("status"),
        "config.measure",
        kpi_name.alias("kpi_name"),
        "config.day_of_week",
    )


def configured_run_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the sparse matrix for every valid request in a single pass over the feeds.

    Writes one folder with a CSV file per run to ``<output>/matrices``, and the rejected runs with
    their reasons to ``<output>/refused``. Weekday columns are null for runs that disable them.
    """
    output = output or new_work_folder(spark, "run-matrices")
    runs = materialize(resolve_run_configs(spark, data_dir))
    is_valid = col("status") == "ok"
    rejected_runs = runs.filter(~is_valid).select(
        "run_id", *ADVERTISER_KEY, col("status").alias("reason")
    )
    publish_table(rejected_runs, f"{output}/refused")

    feeds = read_feeds(spark, data_dir)
    valid_runs = runs.filter(is_valid)
    variants = valid_runs.select(*_VARIANT_KEYS).distinct()
    variant_matrices = materialize(_build_variant_matrices(feeds, variants))
    num_partitions = estimate_partition_count(*feeds)
    joined = salted_join(
        valid_runs,
        variant_matrices,
        _VARIANT_KEYS,
        "run_id",
        partners=DAYS_PER_SERIES,
        min_partitions=num_partitions,
    )
    weekday_columns = {day: when(col("day_of_week"), col(day)) for day in WEEKDAYS}
    matrices = materialize(
        joined.withColumns(weekday_columns).select(
            "run_id", *variant_matrices.drop("measure", "kpi_name").columns
        )
    )
    partitioned = repartition_by_size(
        matrices.drop(*ADVERTISER_KEY), ["run_id"], *feeds
    )
    write_matrix_files(partitioned, f"{output}/matrices", ["run_id"], OPTIONAL_WEEKDAYS)
    return matrices.drop(*LAYOUT_COLUMNS)


def tv_measure_aggregates() -> list[Column]:
    """Return a sum expression per category and measure, named like the vehicle metric columns."""
    return [
        aggregate
        for measure, suffix in MEASURE_SUFFIXES.items()
        for aggregate in category_sums(measure, strict_flags=True, suffix=f"_{suffix}")
    ]


def build_matrix_for_measure(
    days: DataFrame, by: Sequence[str], in_feed_order: bool = False
) -> DataFrame:
    """Build the sparse matrix from spend or impressions, as selected by each row's ``measure``.

    ``days`` must contain both measures. All media columns in the result are doubles, and vehicle
    columns are named ``<vehicle>_value``.
    """
    is_cost = col("measure") == "cost"
    measure_columns = {
        name: when(is_cost, col(f"{name}_spend")).otherwise(col(f"{name}_impressions"))
        for name in CHANNELS
    }
    settings = MatrixSettings("kpi", preset="sparse", by=by)
    matrix = assemble_matrix(days.withColumns(measure_columns), settings, in_feed_order)
    vehicle_renames = {
        settings.vehicle_column(name): f"{name}_value" for name in VEHICLES
    }
    media_columns = [*(f"{name}_raw" for name in CATEGORIES), *vehicle_renames.values()]
    return matrix.withColumnsRenamed(vehicle_renames).withColumns(
        {name: col(name).cast("double") for name in media_columns}
    )


def _build_variant_matrices(feeds: Feeds, variants: DataFrame) -> DataFrame:
    """Build one sparse matrix per requested advertiser, measure and KPI (up to six per advertiser)."""
    days = outer_join_daily(
        ADVERTISER_KEY,
        airings=group_by_day(feeds.airings).agg(*tv_measure_aggregates()),
        kpi=current_kpi(feeds.kpi),
        vehicles=get_latest_vehicles(feeds.vehicles),
    )
    kpi_values = (
        when(col("kpi_name") == name, col(name.lower()).cast("double"))
        for name in KPI_NAMES
    )
    variant_days = days.join(variants, list(ADVERTISER_KEY)).withColumn(
        "kpi", finite_or_null(coalesce(*kpi_values))
    )
    return build_matrix_for_measure(variant_days, _VARIANT_KEYS)
