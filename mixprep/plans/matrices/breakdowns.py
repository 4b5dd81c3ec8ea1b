"""Matrices that break down an advertiser's airings by spot length, daypart or network.

Segments are expanded to one row per advertiser spine day so that they can be compared.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    left,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
)

from mixprep.functions.numbers import to_money, sum_money, zero_if_null
from mixprep.operators.codebook import DictionaryEncoder
from mixprep.operators.daily import (
    aggregate_by_category,
    dated,
    get_first_airing_dates,
    group_by_day,
)
from mixprep.operators.joins import DAYS_PER_SERIES, salted_join, with_salt
from mixprep.operators.matrix import offset_logs
from mixprep.operators.partitions import estimate_partition_count, repartition_by_size
from mixprep.operators.spine import join_daily_sales
from mixprep.session import (
    get_fixed_partition_count,
    joins_in_place,
    materialize,
    new_work_folder,
)
from mixprep.sources.published import LOSSLESS_CSV_OPTIONS, PublishedFolder
from mixprep.sources.tables import Feeds, read_feeds, read_table
from mixprep.vocabulary import ADVERTISER_KEY, CATEGORIES

# Cuts with more rows than this are split across files, since each task sorts all rows it writes.
_ROWS_PER_FILE = 1_000_000


def count_airings_by_length(airings: DataFrame) -> DataFrame:
    """Count airings per advertiser, day and ad length as ``indvar``, including null lengths."""
    counts = group_by_day(airings, (*ADVERTISER_KEY, "ad_length")).agg(
        count("*").alias("indvar")
    )
    return counts.select(*ADVERTISER_KEY, "date", "ad_length", "indvar")


def get_spine_sales(daily_airings: DataFrame, kpi: DataFrame) -> DataFrame:
    """Return each advertiser's spine days with ``sales``, given any table of its airing dates."""
    daily_df = join_daily_sales(
        daily_airings.groupBy(*ADVERTISER_KEY).agg(F.min("date").alias("date")), kpi
    )
    return daily_df.filter("on_spine").select(*ADVERTISER_KEY, "date", "sales")


def ad_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airings per advertiser, day and ad length, excluding null lengths."""
    return count_airings_by_length(
        read_table(spark, data_dir, "airings").dropna(subset="ad_length")
    )


def ad_length_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join daily airing counts per ad length to sales and write the result as CSV to ``output``."""
    feeds = read_feeds(spark, data_dir)
    matrix = _build_length_matrix(count_airings_by_length(feeds.airings), feeds)
    folder = PublishedFolder(
        spark, output or new_work_folder(spark, "ad-length-matrix")
    )
    paths = folder.publish_parts(matrix.write.format("csv").option("header", True))
    return spark.read.csv(paths, schema=matrix.schema, header=True, mode="FAILFAST")


def ad_length_cut_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build ``ad_length_matrix`` as the ``total`` cut, plus non-zero counts by daypart and network.

    The other cuts are named ``daypart:<name>`` and ``network:<name>``. Each cut is written as a
    separate CSV, split into part files if it is too large for one task. ``<output>/manifest.json``
    points to the index of the current files. Each cut's folder name is a readable slug plus a hash
    to prevent collisions.
    """
    feeds = read_feeds(spark, data_dir)
    dimensions = ("daypart", "network")
    cell_keys = ("date", "ad_length")
    counts = materialize(count_airings_by_length(feeds.airings))
    first_airings = get_first_airing_dates(
        counts.withColumnRenamed("date", "airing_date")
    )
    sales = materialize(get_spine_sales(first_airings, feeds.kpi))

    # Shuffle by day once for both the join and the count, before exploding each row into two cuts.
    day_keys = [*ADVERTISER_KEY, "date"]
    num_partitions = estimate_partition_count(*feeds) or get_fixed_partition_count(
        spark
    )
    airings = dated(feeds.airings, "airing_date").dropna(subset="ad_length")
    labeled = airings.withColumns(
        {dim: concat(lit(f"{dim}:"), dim) for dim in dimensions}
    )
    encoder = DictionaryEncoder(labeled, *dimensions)
    cuts = materialize(
        encoder.encode(labeled, *dimensions)
        .repartition(num_partitions, *day_keys)
        .join(sales.repartition(num_partitions, *day_keys).hint("merge"), day_keys)
        .withColumn("cut", explode(array(*dimensions)))
        .dropna(subset="cut")
        .groupBy(*ADVERTISER_KEY, "cut", *cell_keys)
        .agg(count("*").alias("indvar"), F.max("sales").alias("kpi_raw"))
    )
    with joins_in_place(spark):
        totals = materialize(_build_length_matrix(counts, feeds, sales)).withColumn(
            "cut", lit("total")
        )

    # The total cut is materialized separately, so it can be written without a shuffle.
    coalesced_totals = totals.coalesce(
        max(math.ceil(totals.count() / _ROWS_PER_FILE), 1)
    )
    output_df = encoder.decode(
        _repartition_for_write(cuts, num_partitions), "cut"
    ).unionByName(coalesced_totals)
    slug = left(regexp_replace(lower("cut"), "[^a-z0-9]+", "-"), lit(60))
    partition_name = concat_ws("-", slug, left(sha2("cut", 256), lit(24)))
    writer = output_df.withColumn("name", partition_name).write.format("csv")
    folder = PublishedFolder(spark, output or new_work_folder(spark, "ad-length-cuts"))
    folder.publish_parts(writer.options(**LOSSLESS_CSV_OPTIONS), ["name"])
    return encoder.decode(cuts, "cut").unionByName(totals)


def daypart_cut_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled TV cost and sales for the ``total`` cut and each ``daypart:<name>`` cut."""
    feeds = read_feeds(spark, data_dir)
    cut_labels = array_compact(array(lit("total"), concat(lit("daypart:"), "daypart")))
    costs = (
        aggregate_by_category(feeds.airings, by=(*ADVERTISER_KEY, "daypart"))
        .withColumn("cut", explode(cut_labels))
        .groupBy(*ADVERTISER_KEY, "cut", "date")
        .agg(*(sum_money(name).alias(name) for name in CATEGORIES))
    )
    zero_filled = _expand_to_spine(costs, "cut", feeds).select(
        *ADVERTISER_KEY,
        "cut",
        "date",
        *(to_money(name).alias(f"{name}_raw") for name in CATEGORIES),
        to_money("sales").alias("kpi_raw"),
    )
    return zero_filled.select("*", *offset_logs((*CATEGORIES, "kpi")))


def _repartition_for_write(matrix: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition materialized cuts evenly, salting only those too large for one file."""
    salt_counts = matrix.groupBy("cut").agg(
        ceil(count("*") / _ROWS_PER_FILE).alias("salts")
    )
    salted = with_salt(
        matrix, salt_counts.filter("salts > 1"), struct(*ADVERTISER_KEY, "ad_length")
    )
    return salted.repartitionByRange(num_partitions, "cut", "salt").drop("salt")


def _build_length_matrix(
    counts: DataFrame, feeds: Feeds, spine: DataFrame | None = None
) -> DataFrame:
    return _expand_to_spine(counts, "ad_length", feeds, spine).select(
        *ADVERTISER_KEY,
        "date",
        "ad_length",
        zero_if_null("indvar").alias("indvar"),
        col("sales").alias("kpi_raw"),
    )


def _expand_to_spine(
    metrics: DataFrame, segment_col: str, feeds: Feeds, spine: DataFrame | None = None
) -> DataFrame:
    """Expand daily metrics to one row per advertiser, segment and spine day, null where missing.

    Rows with a null ``segment_col`` are dropped, but still count towards the spine's start date.

    Callers that have materialized both ``metrics`` and its ``spine`` should pass the spine and
    evaluate the result under ``joins_in_place``. The metrics are then shuffled to match the
    segment-by-day grid, which is not reshuffled.
    """
    metrics = materialize(metrics) if spine is None else metrics
    segments = metrics.select(*ADVERTISER_KEY, segment_col).dropna().distinct()
    join_spine = partial(
        salted_join,
        segments,
        keys=ADVERTISER_KEY,
        spread_by=segment_col,
        partners=DAYS_PER_SERIES,
    )
    if spine is not None:
        return join_spine(
            spine, min_partitions=estimate_partition_count(*feeds), details=metrics
        )
    grid = join_spine(
        get_spine_sales(metrics, feeds.kpi),
        min_partitions=estimate_partition_count(feeds.kpi),
    )
    join_keys = [*ADVERTISER_KEY, segment_col, "date"]
    return repartition_by_size(grid, join_keys, *feeds).join(
        repartition_by_size(metrics, join_keys, *feeds), join_keys, "left"
    )
