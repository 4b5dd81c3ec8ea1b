"""Train a price model on billed spots to estimate the cost of unbilled ones."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    dayofmonth,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from mixprep.functions.numbers import zero_if_null
from mixprep.operators.daily import latest_spots
from mixprep.operators.joins import lookup_join
from mixprep.session import materialize, new_work_folder
from mixprep.sources.published import publish_table
from mixprep.sources.tables import read_table
from mixprep.vocabulary import ADVERTISER_KEY

# Billed spots that aired on or after this day of the month are held out for testing.
FIRST_TEST_DAY = 25

_CATEGORICAL_FEATURES = (
    "network",
    "daypart",
    "placement_type",
    "ad_length",
    "local_cover_up",
    "program_analysis",
)

# Category cardinality is unbounded. Hashing fixes the size of the model and its normal equations.
_NUM_HASH_FEATURES = 1024
_REG_PARAM = 1e-4

# An advertiser's discount is shrunk toward zero, by half at this many billed spots.
_SHRINKAGE_PRIOR_SPOTS = 10

# Predictions are clipped to the range that the cost column can store.
_LOG_PRICE_RANGE = (math.log(0.01), math.log(1e16))


def estimate_airing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spot's ``predicted_cost`` and split: ``train``, ``test`` or ``unpriced``."""
    return predict_spot_prices(read_table(spark, data_dir, "airings"))


def predict_spot_prices(airings_df: DataFrame) -> DataFrame:
    """Predict the price of each spot's latest version with a two-stage model fitted on ``train``.

    A market model regresses log price on impressions and the categorical features. Each
    advertiser's discount, its shrunken mean residual from the market model, is then added.
    """
    cost = col("airing_cost")
    is_test = dayofmonth("airing_date") >= FIRST_TEST_DAY
    split = when(cost > 0, when(is_test, "test").otherwise("train")).otherwise(
        "unpriced"
    )
    columns = (
        *ADVERTISER_KEY,
        "airing_date",
        "airing_cost",
        "impressions",
        *_CATEGORICAL_FEATURES,
    )
    spots_df = publish_table(
        latest_spots(airings_df, columns).withColumn("split_name", split),
        new_work_folder(airings_df.sparkSession, "priced-spots"),
    ).withColumns({**_feature_columns(), "log_cost": log(cost)})
    train_df = spots_df.filter(col("split_name") == "train")
    output_cols = ("airing_id", *ADVERTISER_KEY, "split_name", "airing_cost")
    if train_df.isEmpty():
        return train_df.select(
            *output_cols, lit(None).cast("double").alias("predicted_cost")
        )

    market_model = _build_market_pipeline().fit(train_df)
    residual = col("log_cost") - col("market_log")
    discount = F.sum(residual) / (count("*") + _SHRINKAGE_PRIOR_SPOTS)
    discount_keys = [*ADVERTISER_KEY, "rated"]
    grouped = market_model.transform(train_df).groupBy(*discount_keys)
    discounts_df = materialize(grouped.agg(discount.alias("discount")))

    lower_bound, upper_bound = map(lit, _LOG_PRICE_RANGE)
    log_price = least(
        greatest(col("market_log") + zero_if_null("discount"), lower_bound), upper_bound
    )
    scored_df = market_model.transform(
        lookup_join(spots_df, discounts_df, discount_keys, "airing_id", "left")
    )
    return scored_df.select(*output_cols, exp(log_price).alias("predicted_cost"))


def _feature_columns() -> dict[str, Column]:
    """Cross categories with ``rated``: as proxies for missing impressions they need separate weights."""
    is_rated = zero_if_null("impressions") > 0
    crossed_features = {
        f"{name}_key": concat_ws("|", is_rated, name) for name in _CATEGORICAL_FEATURES
    }
    return {
        "rated": is_rated,
        "log_audience": zero_if_null(log("impressions")),
        **crossed_features,
    }


def _build_market_pipeline() -> Pipeline:
    categorical_cols = [f"{name}_key" for name in _CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=categorical_cols,
                outputCol="traits",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            VectorAssembler(
                inputCols=["rated", "log_audience", "traits"], outputCol="features"
            ),
            LinearRegression(
                labelCol="log_cost",
                predictionCol="market_log",
                regParam=_REG_PARAM,
                solver="normal",
            ),
        ]
    )
