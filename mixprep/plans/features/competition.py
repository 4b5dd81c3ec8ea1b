"""Competitor advertising pressure, used as a control variable in an advertiser's mix model."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    inline,
    isnotnull,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from mixprep.functions.numbers import zero_if_null, safe_divide
from mixprep.functions.rows import explode_variants
from mixprep.operators.codebook import DictionaryEncoder
from mixprep.operators.daily import (
    get_latest_sales,
    dated,
    get_first_airing_dates,
    latest_spots,
    outer_join_daily,
    union_tables,
)
from mixprep.operators.joins import DAYS_PER_SERIES, find_skewed_keys, with_salt
from mixprep.operators.partitions import estimate_partition_count, repartition_by_size
from mixprep.operators.spine import with_spine
from mixprep.session import get_fixed_partition_count, materialize
from mixprep.sources.tables import Feeds, read_feeds
from mixprep.vocabulary import ADVERTISER_KEY

_ADVERTISER_NETWORK_KEYS = (*ADVERTISER_KEY, "network")
_DAY_KEYS = (*ADVERTISER_KEY, "date")

# Advertisers with more spots than this, or than the average partition, are salted to limit skew.
_SPOTS_PER_CHUNK = 50_000


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each advertiser's impressions with competitors' on its networks, per spine day.

    Uses the latest version of every dated spot with a network and positive impressions. Each
    network is weighted by its share of the advertiser's total impressions. ``own_pressure`` is the
    weighted sum of the advertiser's impressions on that day, and ``rival_pressure`` is the same sum
    for all other advertisers. ``share_of_voice`` is the advertiser's share of the two combined, or
    null if both are 0. Advertisers with no qualifying spots are omitted.
    """
    feeds = read_feeds(spark, data_dir)
    columns = (*_ADVERTISER_NETWORK_KEYS, "airing_date", "impressions")
    spots = dated(latest_spots(feeds.airings, columns), "airing_date")
    valid_spots = spots.filter(isnotnull("network") & (col("impressions") > 0))
    impressions = materialize(
        valid_spots.select(*_ADVERTISER_NETWORK_KEYS, "date", "impressions")
    )
    network_daily = materialize(
        impressions.groupBy("network", "date").agg(_audience_sum())
    )
    encoder = DictionaryEncoder(network_daily, "network")
    num_partitions = max(
        get_fixed_partition_count(spark), estimate_partition_count(*feeds) or 1
    )
    sums = materialize(_compute_advertiser_sums(impressions, encoder, num_partitions))
    by_network = sums.dropna(subset="network").select(
        *_ADVERTISER_NETWORK_KEYS, col("sum").alias("weight")
    )
    by_day = sums.dropna(subset="date").select(*_DAY_KEYS, col("sum").alias("own"))

    spine = materialize(_compute_spine_totals(feeds, by_network))
    date_ranges = spine.groupBy(*ADVERTISER_KEY).agg(
        F.min("date").alias("start"), F.max("date").alias("end")
    )
    weights = materialize(by_network.join(date_ranges, list(ADVERTISER_KEY)))
    market_df = _join_market_audience(
        weights, encoder.encode(network_daily, "network"), num_partitions
    )
    weighted_sum = F.sum(col("weight") * col("audience"))
    by_block = market_df.groupBy("block", *_DAY_KEYS).agg(
        weighted_sum.alias("everyone")
    )
    daily_df = (
        repartition_by_size(
            union_tables([spine, by_day, by_block.drop("block")]), _DAY_KEYS, *feeds
        )
        .groupBy(*_DAY_KEYS)
        .agg(
            F.max("total").alias("total"),
            *(F.sum(n).alias(n) for n in ("own", "everyone")),
        )
    )
    # Competitor pressure is market minus own. Whole numbers keep even a small difference exact.
    own = zero_if_null("own")
    market = zero_if_null("everyone")
    total_weight = col("total")
    return daily_df.filter(total_weight.isNotNull()).select(
        *_DAY_KEYS,
        safe_divide(own, total_weight).alias("own_pressure"),
        safe_divide(market - own, total_weight).alias("rival_pressure"),
        safe_divide(own, market).alias("share_of_voice"),
    )


def _audience_sum() -> Column:
    """Sum impressions into ``audience``, using a decimal to avoid 64-bit overflow."""
    return F.sum(col("impressions").cast("decimal(20,0)")).alias("audience")


def _compute_advertiser_sums(
    impressions: DataFrame, encoder: DictionaryEncoder, num_partitions: int
) -> DataFrame:
    """Compute each advertiser's weights by ``network`` and weighted impressions by ``date``.

    Both are returned in ``sum``, with the other key null, and are aggregated within the same
    partition so that spots are shuffled only once. Skewed advertisers are pre-aggregated by network
    and day, then salted by network, so their dates get one row per salt. Networks are
    dictionary-encoded with ``encoder`` before the shuffle and are returned encoded.
    """
    skew_threshold = min(_SPOTS_PER_CHUNK, impressions.count() // num_partitions)
    skewed_keys = materialize(
        find_skewed_keys(impressions, ADVERTISER_KEY, at_most=skew_threshold)
    )
    unskewed, skewed = (
        impressions.join(broadcast(skewed_keys), [*ADVERTISER_KEY], how)
        for how in ("anti", "semi")
    )
    preaggregated = skewed.groupBy(*_ADVERTISER_NETWORK_KEYS, "date").agg(
        _audience_sum()
    )
    salted_key = (*ADVERTISER_KEY, "salt")
    # Decimals are larger than integers, so unaggregated spots are widened only after the shuffle.
    salted = (
        encoder.encode(
            with_salt(union_tables([unskewed, preaggregated]), skewed_keys, "network"),
            "network",
        )
        .select(*salted_key, "network", "audience", "date", "impressions")
        .repartition(num_partitions, *salted_key)
        .withColumn("audience", coalesce("audience", "impressions"))
    )

    audience = col("audience").cast("decimal(38,0)")
    weight = col("weight")
    by_network = {"network": col("network"), "date": None, "part": audience}
    by_day = {"network": None, "date": col("date"), "part": weight * audience}
    return (
        salted.withColumn(
            "weight", F.sum("audience").over(Window.partitionBy(*salted_key, "network"))
        )
        .select(*salted_key, explode_variants([by_network, by_day]))
        .groupBy(*salted_key, "network", "date")
        .agg(F.sum("part").alias("sum"))
    )


def _compute_spine_totals(feeds: Feeds, weights: DataFrame) -> DataFrame:
    """Return the spine days of each advertiser in ``weights``, with its ``total`` weight."""
    totals = weights.groupBy(*ADVERTISER_KEY).agg(F.sum("weight").alias("total"))
    first_airings = get_first_airing_dates(feeds.airings).join(
        totals, list(ADVERTISER_KEY)
    )
    daily_df = outer_join_daily(
        ADVERTISER_KEY,
        airings=first_airings,
        kpi=get_latest_sales(feeds.kpi).drop("sales"),
    )
    total_weight = F.max("total").over(Window.partitionBy(*ADVERTISER_KEY))
    return (
        with_spine(daily_df)
        .withColumn("total", total_weight)
        .filter("on_spine")
        .select(*_DAY_KEYS, "total")
    )


def _join_market_audience(
    weights: DataFrame, network_daily: DataFrame, num_blocks: int
) -> DataFrame:
    """Join each weight to its network's total daily ``audience`` from ``start`` to ``end``.

    The result is far larger than the input, so it must be aggregated before any further shuffle.
    Advertisers are hash-partitioned into blocks, and a network's daily series is replicated once to
    each block that uses it. This also avoids skew on popular networks. An advertiser with very many
    networks is salted across several blocks.
    """
    salted = with_salt(
        weights, find_skewed_keys(weights, ADVERTISER_KEY, DAYS_PER_SERIES), "network"
    )
    bucketed = salted.withColumn(
        "block", pmod(xxhash64(*ADVERTISER_KEY, "salt"), num_blocks).cast("int")
    )

    # Replicate dates and audiences as two arrays, which are far smaller than one array of structs.
    sorted_days = sort_array(collect_list(struct("date", "audience")))
    series = network_daily.groupBy("network").agg(
        *(sorted_days[n].alias(n) for n in ("date", "audience"))
    )
    network_blocks = bucketed.groupBy("network").agg(
        collect_set("block").alias("blocks")
    )
    replicated = (
        series.join(network_blocks, "network")
        .withColumn("block", explode("blocks"))
        .drop("blocks")
    )

    colocated = union_tables([bucketed, replicated]).repartitionById(
        num_blocks, "block"
    )
    pairs = arrays_zip("date", "audience")
    market = first(pairs, ignorenulls=True).over(Window.partitionBy("block", "network"))
    joined = colocated.withColumn("market", market).filter(isnotnull("weight"))
    exploded = joined.select(
        "block", *ADVERTISER_KEY, "weight", "start", "end", inline("market")
    )
    return exploded.filter("date BETWEEN start AND end").drop("start", "end")
