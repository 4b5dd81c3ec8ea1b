"""Audit the accuracy of the TV cost in the matrix."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    first,
    greatest,
    length,
    levenshtein,
    max_by,
    min_by,
    regexp_replace,
    struct,
    translate,
    when,
)

from mixprep.functions.airings import (
    category_count,
    category_rules,
    effective_cost,
    is_national,
)
from mixprep.functions.dates import month_start
from mixprep.functions.numbers import to_money, sum_money, safe_divide
from mixprep.functions.rows import explode_variants
from mixprep.operators.daily import dated, explode_categories
from mixprep.sources.tables import read_table
from mixprep.vocabulary import ADVERTISER_KEY, NAMED_PLACEMENTS

# Spellings are normalized to lowercase ASCII letters and digits before comparison.
_IGNORED_CHARACTERS = "[^A-Za-z0-9]"

# Fuzzy match tolerance: allow one edit per this many characters of the normalized placement name.
_CHARACTERS_PER_EDIT = 4


def classified_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row with its matrix contribution, for tracing daily totals back to spots.

    ``flag_rule_matters`` flags rows that the sparse preset categorises differently.
    """
    rules = category_rules()
    strict_rules = category_rules(strict_flags=True)
    mismatches = (~rules[name].eqNullSafe(strict_rules[name]) for name in rules)
    return read_table(spark, data_dir, "airings").select(
        "airing_id",
        "received_at",
        *ADVERTISER_KEY,
        "airing_date",
        effective_cost().alias("cost"),
        _cost_basis(),
        *(rule.eqNullSafe(True).alias(f"in_{name}") for name, rule in rules.items()),
        greatest(*mismatches).alias("flag_rule_matters"),
    )


def category_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly category totals with the total TV cost.

    Categories overlap and do not cover every airing, so each row satisfies
    ``total_cost = category_cost - double_cost + uncategorised_cost``.
    """
    airings = dated(read_table(spark, data_dir, "airings"), "airing_date")
    by_category_count = airings.groupBy(
        *ADVERTISER_KEY, month_start("date"), category_count().alias("categories")
    ).agg(F.count("*").alias("airings"), F.sum(effective_cost()).alias("cost"))
    num_categories = col("categories")
    count = col("airings")
    cost = col("cost")
    return by_category_count.groupBy(*ADVERTISER_KEY, "month_start").agg(
        F.sum(count).alias("airing_count"),
        F.sum(when(num_categories == 2, count).otherwise(0)).alias("double_count"),
        F.sum(when(num_categories == 0, count).otherwise(0)).alias(
            "uncategorised_count"
        ),
        sum_money(cost).alias("total_cost"),
        sum_money(cost * num_categories).alias("category_cost"),
        sum_money(when(num_categories == 2, cost)).alias("double_cost"),
        sum_money(when(num_categories == 0, cost)).alias("uncategorised_cost"),
    )


def cost_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each advertiser's airings by cost basis.

    The ``basis`` is ``billed``, ``credit``, ``missing``, ``estimated``, or ``unvalued`` for a cost
    of 0 without a usable estimate.
    """
    count = col("airing_count")
    share = count / F.sum(count).over(Window.partitionBy(*ADVERTISER_KEY))
    return (
        read_table(spark, data_dir, "airings")
        .groupBy(*ADVERTISER_KEY, _cost_basis())
        .agg(
            F.count("*").alias("airing_count"),
            sum_money(effective_cost()).alias("cost"),
            sum_money("airing_estimated_value").alias("estimated_value"),
        )
        .select(
            *ADVERTISER_KEY,
            "basis",
            count,
            share.alias("airing_share"),
            "cost",
            "estimated_value",
        )
    )


def estimate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the cost fallback over- or understates cost per advertiser and category.

    ``billed_per_estimate`` is the ratio of billed cost to estimated value over airings where both
    are positive. ``expected_bill`` applies that ratio to ``fallback_cost``, the cost the matrix
    takes from estimates. The ratio and ``expected_bill`` are null if there are no such airings.
    """
    cost = col("airing_cost")
    estimate = col("airing_estimated_value")
    is_comparable = (cost > 0) & (estimate > 0)
    ratio = safe_divide(
        F.sum(when(is_comparable, cost)), F.sum(when(is_comparable, estimate))
    )
    fallback_cost = sum_money(when(cost == 0, estimate))
    return (
        dated(explode_categories(read_table(spark, data_dir, "airings")), "airing_date")
        .groupBy(*ADVERTISER_KEY, "category")
        .agg(
            count_if(is_comparable).alias("compared_count"),
            ratio.alias("billed_per_estimate"),
            fallback_cost.alias("fallback_cost"),
            (fallback_cost * ratio).alias("expected_bill"),
        )
    )


def placement_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of named placements, which get misclassified as national TV.

    The log is aggregated to distinct spellings first, so only those are fuzzy matched.
    """
    spellings = (
        read_table(spark, data_dir, "airings")
        .filter(~col("placement_type").isin(*NAMED_PLACEMENTS))
        .groupBy("placement_type")
        .agg(
            F.count("*").alias("airing_count"),
            count_distinct(*ADVERTISER_KEY).alias("advertiser_count"),
            sum_money(when(is_national(), effective_cost())).alias("national_cost"),
        )
    )
    stripped = regexp_replace("placement_type", _IGNORED_CHARACTERS, "")
    normalized = translate(stripped, ascii_uppercase, ascii_lowercase)
    candidates = explode_variants(
        {
            "rank": rank,
            "name": name,
            "folded_name": re.sub(_IGNORED_CHARACTERS, "", name).lower(),
        }
        for rank, name in enumerate(NAMED_PLACEMENTS)
    )
    best_match = min_by("name", struct("distance", "rank")).alias("likely_placement")
    return (
        spellings.select("*", candidates)
        .withColumn("distance", levenshtein(normalized, "folded_name"))
        .filter(col("distance") * _CHARACTERS_PER_EDIT <= length("folded_name"))
        .groupBy(*spellings.columns)
        .agg(best_match)
        .select("placement_type", "likely_placement", *spellings.columns[1:])
    )


def repeated_airing_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and re-sent spots inflate each advertiser's cost.

    The matrix counts every row of the log without deduplicating.
    """
    deliveries = (
        read_table(spark, data_dir, "airings")
        .withColumn("cost", effective_cost())
        .groupBy(*ADVERTISER_KEY, "airing_id", "received_at")
        .agg(F.count("*").alias("rows"), first("cost").alias("cost"))
    )
    spots = deliveries.groupBy(*ADVERTISER_KEY, "airing_id").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("deliveries"),
        F.sum(col("cost") * col("rows")).alias("row_cost"),
        max_by("cost", "received_at").alias("spot_cost"),
    )
    row_cost = sum_money("row_cost")
    spot_cost = sum_money("spot_cost")
    return spots.groupBy(*ADVERTISER_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("spot_count"),
        F.sum(col("rows") - col("deliveries")).alias("copy_count"),
        F.sum(col("deliveries") - 1).alias("resend_count"),
        row_cost.alias("row_cost"),
        spot_cost.alias("spot_cost"),
        to_money(row_cost - spot_cost).alias("overcount"),
    )


def _cost_basis() -> Column:
    cost = col("airing_cost")
    return (
        when(cost > 0, "billed")
        .when(cost < 0, "credit")
        .when(cost.isNull(), "missing")
        .when(col("airing_estimated_value") != 0, "estimated")
        .otherwise("unvalued")
        .alias("basis")
    )
