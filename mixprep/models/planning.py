"""Apply the fitted models to attribute sales to channels and optimise budget allocation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expm1,
    expr,
    flatten,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from mixprep.functions.dates import week_start
from mixprep.functions.numbers import sum_money, zero_if_null, safe_divide, total
from mixprep.functions.rows import explode_variants
from mixprep.models.design import INTERCEPT, REGRESSORS, is_model_row, load_model_rows
from mixprep.models.regression import extract_coefficients, fit_models, save_models
from mixprep.operators.partitions import repartition_by_size
from mixprep.plans.matrices.from_feeds import build_feed_matrix
from mixprep.session import materialize, new_work_folder
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY, CHANNELS, LOG_OFFSET


def channel_contributions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the models, save them to ``output`` and run ``score_channels`` on the saved copy."""
    matrix_df = _materialize_matrix(build_feed_matrix(read_feeds(spark, data_dir)))
    coefficients_df = save_models(
        matrix_df, output or new_work_folder(spark, "mix-models")
    )
    return score_channels(matrix_df.filter(is_model_row()), coefficients_df)


def score_channels(df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    """Compute each modelled channel's sales contribution and return on spend over ``df``.

    A contribution is predicted sales minus the prediction with zero spend on that channel. The
    model is multiplicative, so contributions need not sum to total sales.
    """
    per_channel = explode_variants(
        {"channel": name, "cost": col(f"{name}_raw"), "lift": col(f"{name}_lift")}
        for name in CHANNELS
    )
    incremental_sales = -col("predicted") * expm1(-col("lift"))
    return (
        with_predictions(df, coefficients_df)
        .select(*ADVERTISER_KEY, "predicted", per_channel)
        .dropna(subset="lift")
        .groupBy(*ADVERTISER_KEY, "channel")
        .agg(
            sum_money("cost").alias("cost"),
            F.sum(incremental_sales).alias("contribution"),
        )
        .withColumn("return_on_spend", safe_divide(col("contribution"), col("cost")))
    )


def with_predictions(df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    """Add ``predicted`` sales to the model rows, dropping advertisers that have no model.

    ``<channel>_lift`` is the channel's effect on log sales relative to zero spend.
    It is null for channels excluded from the model.
    """
    weight_map = map_from_entries(collect_list(struct("term", "coefficient")))
    models_df = coefficients_df.groupBy(*ADVERTISER_KEY).agg(
        weight_map.alias("weights")
    )
    weights = col("weights")
    log_prediction = weights[INTERCEPT] + sum(
        zero_if_null(weights[name] * col(name)) for name in REGRESSORS
    )
    lift_cols = {
        f"{name}_lift": weights[f"{name}_log"]
        * (col(f"{name}_log") - log(lit(LOG_OFFSET)))
        for name in CHANNELS
    }
    joined_df = df.join(models_df, list(ADVERTISER_KEY))
    return joined_df.withColumns({"predicted": exp(log_prediction), **lift_cols}).drop(
        "weights"
    )


def weekly_sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose weekly sales additively into a baseline, channel contributions and a residual.

    The baseline is the prediction with zero spend on all channels. Each day's incremental sales
    are allocated in proportion to channel lift, so that joint effects are not double-counted.
    """
    matrix_df = _materialize_matrix(load_model_rows(spark, data_dir))
    predicted = col("predicted")
    lift = col("lift")
    sales_per_lift = predicted * coalesce(try_divide(-expm1(-lift), lift), lit(1))
    return (
        with_predictions(matrix_df, extract_coefficients(fit_models(matrix_df)))
        .withColumn("lift", sum(zero_if_null(f"{name}_lift") for name in CHANNELS))
        .withColumn("sales_per_lift", sales_per_lift)
        .groupBy(*ADVERTISER_KEY, week_start("date"))
        .agg(
            sum_money("kpi_raw").alias("sales"),
            F.sum(predicted * exp(-lift)).alias("base"),
            *(
                total(expr(f"sales_per_lift * {name}_lift")).alias(name)
                for name in CHANNELS
            ),
            F.sum(col("kpi_raw") - predicted).alias("unexplained"),
        )
    )


def budget_reallocation(
    spark: SparkSession, data_dir: str, leeway: float = 0.5
) -> DataFrame:
    """Reallocate each advertiser's mean daily budget across channels to maximise predicted sales.

    Only channels with a positive effect are included. ``leeway`` caps each one's relative change.
    """
    matrix_df = _materialize_matrix(load_model_rows(spark, data_dir))
    mean_spend = (
        safe_divide(F.sum(f"{name}_raw"), count("*")).alias(name) for name in CHANNELS
    )
    budgets_df = matrix_df.groupBy(*ADVERTISER_KEY).agg(*mean_spend)
    budgets_df = budgets_df.unpivot(
        list(ADVERTISER_KEY), list(CHANNELS), "channel", "current_spend"
    )
    effects_df = extract_coefficients(fit_models(matrix_df)).filter(
        col("coefficient") > 0
    )
    effects_df = effects_df.withColumn("channel", regexp_replace("term", "_log$", ""))
    return optimize_budget_split(
        budgets_df.join(effects_df, [*ADVERTISER_KEY, "channel"]), leeway
    )


def optimize_budget_split(channels_df: DataFrame, leeway: float) -> DataFrame:
    """Maximise an advertiser's sum of ``coefficient * ln(spend + offset)`` at the same total spend.

    At the optimum, ``spend + offset`` equals the coefficient times a shared multiplier for every
    channel not at a bound. Total spend is piecewise linear in the multiplier, with a knot wherever
    a channel hits a bound, so the exact solution interpolates between two of at most sixteen knots.
    """
    if not 0 < leeway <= 1:
        raise ValueError(f"The leeway must be above 0 and at most 1, not {leeway}")
    current_spend = col("current_spend")
    this_channel = col("own")
    all_channels = col("peers")
    window = Window.partitionBy(*ADVERTISER_KEY)

    def clamp_spend(channel: Column, multiplier: Column) -> Column:
        unconstrained = channel.coefficient * multiplier - LOG_OFFSET
        return least(greatest(unconstrained, channel.low), channel.high)

    def build_knot(channel: Column, bound: str) -> Column:
        multiplier = (channel[bound] + LOG_OFFSET) / channel.coefficient
        total_spend = aggregate(
            all_channels, lit(0.0), lambda acc, x: acc + clamp_spend(x, multiplier)
        )
        return struct(
            total_spend.alias("total"),
            clamp_spend(this_channel, multiplier).alias("spend"),
        )

    bounds = (current_spend * (1 - leeway)).alias("low"), (
        current_spend * (1 + leeway)
    ).alias("high")
    knots = transform(
        all_channels, lambda x: array(build_knot(x, "low"), build_knot(x, "high"))
    )
    budget = col("budget")
    lower_knot = col("below")
    upper_knot = col("above")
    fraction = (budget - lower_knot.total) / (upper_knot.total - lower_knot.total)
    proposed_spend = lower_knot.spend + fraction * (upper_knot.spend - lower_knot.spend)
    return (
        channels_df.withColumn("own", struct("coefficient", *bounds))
        .withColumn("peers", sort_array(collect_list(this_channel).over(window)))
        .withColumn("budget", F.sum(current_spend).over(window))
        .withColumn("knots", flatten(knots))
        .withColumn("below", array_max(F.filter("knots", lambda k: k.total <= budget)))
        .withColumn("above", array_min(F.filter("knots", lambda k: k.total > budget)))
        .select(
            *ADVERTISER_KEY,
            "channel",
            current_spend,
            when(size(all_channels) == 1, current_spend)
            .otherwise(proposed_spend)
            .alias("proposed_spend"),
        )
    )


def _materialize_matrix(matrix_df: DataFrame) -> DataFrame:
    """Materialize the matrix and repartition by advertiser to bound task size in fits and joins."""
    return repartition_by_size(materialize(matrix_df), ADVERTISER_KEY, matrix_df)
