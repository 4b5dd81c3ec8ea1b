"""Benchmark prices against comparable spots to distinguish overpaying from weak advertising."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, when

from mixprep.functions.numbers import sum_money, safe_divide, total
from mixprep.operators.daily import dated, latest_spots
from mixprep.operators.joins import lookup_join
from mixprep.session import materialize
from mixprep.sources.tables import read_table
from mixprep.vocabulary import ADVERTISER_KEY

_COMPARISON_KEYS = ("network", "daypart", "ad_length")
_MARKET_KEYS = ("quarter_start", *_COMPARISON_KEYS)


def media_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each advertiser's quarterly cost with the cost of its impressions at peer prices.

    Uses the latest version of every dated spot with positive cost and impressions. Each spot is
    benchmarked against all other advertisers' spots with the same quarter, network, daypart and
    length, provided these keys are non-null and such spots exist. A ``price_index`` above 1 means
    the advertiser paid more than its peers.
    """
    columns = (
        *ADVERTISER_KEY,
        "airing_date",
        "airing_cost",
        "impressions",
        *_COMPARISON_KEYS,
    )
    spots = dated(
        latest_spots(read_table(spark, data_dir, "airings"), columns), "airing_date"
    )
    purchases = materialize(
        spots.filter((col("airing_cost") > 0) & (col("impressions") > 0))
        .withColumn("quarter_start", trunc("date", "quarter"))
        .groupBy(*ADVERTISER_KEY, *_MARKET_KEYS)
        .agg(
            count("*").alias("spots"),
            F.sum("airing_cost").alias("paid"),
            F.sum(col("impressions").cast("decimal(20,0)")).alias("audience"),
        )
    )
    by_market = purchases.dropna(subset=_COMPARISON_KEYS).groupBy(*_MARKET_KEYS)
    market_totals = by_market.agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("paid", "audience"))
    )

    # Subtract the advertiser's own totals from the market totals to avoid a self-join.
    peer_totals = (col(f"all_{name}") - col(name) for name in ("paid", "audience"))
    benchmark_cost = col("audience") * safe_divide(*peer_totals)
    has_benchmark = benchmark_cost.isNotNull()
    return (
        lookup_join(
            purchases, materialize(market_totals), _MARKET_KEYS, "advertiser_id", "left"
        )
        .groupBy(*ADVERTISER_KEY, "quarter_start")
        .agg(
            total("spots").alias("spot_count"),
            sum_money("paid").alias("cost"),
            total(when(has_benchmark, col("spots"))).alias("compared_count"),
            sum_money(when(has_benchmark, col("paid"))).alias("compared_cost"),
            total(benchmark_cost).alias("benchmark_cost"),
        )
        .withColumn(
            "price_index", safe_divide(col("compared_cost"), col("benchmark_cost"))
        )
    )
