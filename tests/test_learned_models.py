"""Models with no exact reference result are tested on holdout accuracy and parameter recovery."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from mixprep.models.design import CHANNEL_TERMS, load_model_rows
from mixprep.models.forecast import forecast_holdout, sales_holdout_forecast
from mixprep.models.hierarchical import fit_hierarchical_model, hierarchical_mix_model
from mixprep.models.imputation import impute_missing_sales, impute_sales
from mixprep.models.prices import estimate_airing_prices, predict_spot_prices
from mixprep.models.saturation import fit_saturation, saturation_response_curves
from mixprep.plans.matrices.from_feeds import build_feed_matrix
from mixprep.sources.tables import read_feeds, read_table
from mixprep.sql_text import load_sql
from mixprep.vocabulary import CHANNELS, WEEKDAYS
from tests import plain_models as plain
from tests.support import assert_matches_sql, assert_same_rows, rows_of, write_tables


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_date_range(num_days):
    return [dt.date(2023, 1, 1) + dt.timedelta(day) for day in range(num_days)]


def test_forecast_covers_last_fourteen_model_rows(spark, data_dir):
    result = rows_of(sales_holdout_forecast(spark, data_dir))
    assert all(0 < row.pop("predicted_sales") < np.inf for row in result)
    expected = [
        {"advertiser_id": key, "date": row.date, "actual_sales": row.kpi_raw}
        for key, rows in plain.series(data_dir).items()
        if len(rows) >= 40
        for row in rows.tail(14).itertuples()
    ]
    assert_same_rows(result, expected)


def test_forecast_beats_mean_baseline(spark, sample_dir):
    result = to_pandas(sales_holdout_forecast(spark, sample_dir))
    train_means = {
        key: rows["kpi_log"][:-14].mean()
        for key, rows in plain.series(sample_dir).items()
    }
    actual = np.log(result["actual_sales"].astype(float))
    mae = (np.log(result["predicted_sales"]) - actual).abs().mean()
    assert mae <= 0.8 * (result["advertiser_id"].map(train_means) - actual).abs().mean()


def test_holdout_sales_do_not_leak_into_forecast(spark, awkward_dir):
    matrix_df = build_feed_matrix(read_feeds(spark, awkward_dir)).where(
        "advertiser_id = 1"
    )
    baseline = rows_of(forecast_holdout(matrix_df).drop("actual_sales"))
    factor = when(col("date") >= min(row["date"] for row in baseline), 9).otherwise(1)
    perturbed_df = matrix_df.withColumns(
        {name: col(name) * factor for name in ("kpi_raw", "kpi_log")}
    )
    assert_same_rows(
        rows_of(forecast_holdout(perturbed_df).drop("actual_sales")), baseline
    )


def test_predicts_price_for_every_spot(spark, data_dir):
    result = estimate_airing_prices(spark, data_dir)
    query = f"""
        SELECT airing_id, advertiser_id,
               CASE WHEN coalesce(airing_cost, 0) <= 0 THEN 'unpriced'
                    WHEN day(airing_date) >= 25 THEN 'test' ELSE 'train' END AS split_name,
               airing_cost
        FROM ({load_sql("latest_spots")})
    """
    assert_matches_sql(result.drop("predicted_cost"), data_dir, query)
    assert all(0 < row["predicted_cost"] < np.inf for row in rows_of(result))


def test_price_model_beats_mean_baseline_on_holdout(spark, sample_dir):
    spots = to_pandas(
        estimate_airing_prices(spark, sample_dir).where("airing_cost > 0")
    )
    actual = np.log(spots["airing_cost"].astype(float))
    is_test = spots["split_name"] == "test"
    mae = (np.log(spots["predicted_cost"]) - actual)[is_test].abs().mean()
    assert mae <= 0.6 * (actual[is_test] - actual[~is_test].mean()).abs().mean()


def test_holdout_costs_and_estimates_do_not_leak_into_prices(spark, awkward_dir):
    airings_df = read_table(spark, awkward_dir, "airings")
    perturbed_df = airings_df.withColumns(
        {
            "airing_cost": expr("airing_cost * if(day(airing_date) >= 25, 9, 1)"),
            "airing_estimated_value": lit(1),
        }
    )
    baseline, actual = (
        rows_of(predict_spot_prices(df).drop("airing_cost"))
        for df in (airings_df, perturbed_df)
    )
    assert_same_rows(actual, baseline, rel=1e-4)


def test_price_model_trains_on_single_billed_spot(spark, tmp_path):
    defaults = {"advertiser_id": 1, "received_at": dt.datetime(2024, 1, 1)}
    airings = [
        {**defaults, "airing_id": 1, "airing_cost": Decimal(40)},
        {**defaults, "airing_id": 2, "impressions": 2**63 - 1, "network": "new"},
    ]
    result = rows_of(
        estimate_airing_prices(spark, write_tables(tmp_path, airings=airings))
    )
    assert [row["predicted_cost"] for row in result] == pytest.approx([40, 40])


def test_saturation_recovers_true_parameters_despite_outliers(spark):
    rng, num_days = np.random.default_rng(1), 600
    daily_pdf = pd.DataFrame({"advertiser_id": 1, "date": make_date_range(num_days)})
    daily_pdf[list(CHANNELS)] = 0.0
    sales = 3000 + 0.5 * np.arange(num_days) + 200 * (np.arange(num_days) % 7 == 2)
    true_params = {
        "national": (0.7, 0.5, 600),
        "vod": (0.2, 2.0, 900),
        "hulu": (0.0, 1.0, 0),
    }
    for channel, (decay, half_saturation_ratio, ceiling) in true_params.items():
        daily_pdf[channel] = spend = rng.exponential(500, num_days) * (
            rng.random(num_days) < 0.5
        )
        adstock = np.convolve(spend, (1 - decay) * decay ** np.arange(num_days))[
            :num_days
        ]
        sales += (
            ceiling
            * adstock
            / (adstock + half_saturation_ratio * spend[spend > 0].mean())
        )
    sales[::150] *= 20
    daily_pdf["sales"] = sales + rng.normal(0, 5, num_days)

    fits = {
        row["channel"]: row
        for row in rows_of(fit_saturation(spark.createDataFrame(daily_pdf)))
    }
    assert fits.keys() == true_params.keys()
    assert fits.pop("hulu")["ceiling"] < 20
    for channel, row in fits.items():
        fitted_params = (
            row["decay"],
            row["half_saturation"] / row["usual_spend"],
            row["ceiling"],
        )
        assert fitted_params == pytest.approx(true_params[channel], rel=0.02)
        # The spikes account for nearly all of the variance, and no curve explains them.
        spikes = 0.95 * sales[::150]
        unexplained_fraction = spikes @ spikes / num_days / sales.var()
        assert row["r_squared"] == pytest.approx(1 - unexplained_fraction, abs=1e-3)
        assert row["holdout_error"] < 0.1


def test_response_curves_beat_calendar_only_baseline_on_holdout(spark, sample_dir):
    curves = to_pandas(saturation_response_curves(spark, sample_dir))
    assert curves.groupby("advertiser_id")["holdout_error"].first().median() < 0.95


def test_response_curves_start_at_zero_and_are_concave(spark, data_dir):
    curves = to_pandas(saturation_response_curves(spark, data_dir)).sort_values("step")
    statuses = dict(zip(curves["advertiser_id"], curves["status"]))
    assert statuses.keys() >= plain.series(data_dir).keys()
    for key, _, terms in plain.get_fitted_series(data_dir):
        assert statuses[key] == "fitted" or not set(terms) & set(CHANNEL_TERMS)
    curves = curves[curves["status"] == "fitted"]
    assert curves.notna().all(axis=None)
    for _, curve in curves.groupby(["advertiser_id", "channel"]):
        slopes = np.diff(curve["added_sales"]) / np.diff(curve["daily_spend"])
        assert curve["added_sales"].iloc[0] == 0
        assert (slopes >= 0).all() and (np.diff(slopes) <= 1e-12).all()
        assert (slopes <= curve["marginal_return"][:-1] + 1e-12).all()
        assert (slopes >= curve["marginal_return"][1:] - 1e-12).all()


def test_hierarchical_model_covers_true_effects_and_beats_ols_on_short_series(spark):
    rng = np.random.default_rng(2)
    market_effects = np.linspace(0, 0.035, len(CHANNELS))
    true_effects = rng.normal(market_effects, 0.01, (120, len(CHANNELS)))
    series, ols_effects = [], []
    for key, effects in enumerate(true_effects):
        num_days = 200 if key % 2 else 14
        media = rng.normal(0, 3, (num_days, len(CHANNELS)))
        media[:, 1] = media[:, 0 if key == 1 else 1]
        kpi_log = rng.normal(9, 1) + media @ effects + rng.normal(0, 0.15, num_days)
        features = pd.DataFrame(media, columns=CHANNEL_TERMS).assign(
            **dict.fromkeys(WEEKDAYS, 0)
        )
        series.append(
            features.assign(
                advertiser_id=key, date=make_date_range(num_days), kpi_log=kpi_log
            )
        )
        ols_effects.append(
            plain.solve_least_squares(
                plain.build_design_matrix(features, list(CHANNEL_TERMS)), kpi_log
            )[1:]
        )

    result = to_pandas(fit_hierarchical_model(spark.createDataFrame(pd.concat(series))))

    def pivot_by_channel(column):
        wide = result.pivot(index="advertiser_id", columns="channel", values=column)
        return wide[list(CHANNELS)].to_numpy()

    assert (
        0.86
        < np.mean(
            (pivot_by_channel("lower_bound") < true_effects)
            & (true_effects < pivot_by_channel("upper_bound"))
        )
        < 0.94
    )
    assert pivot_by_channel("market_effect")[0] == pytest.approx(
        market_effects, abs=0.004
    )
    assert (
        np.abs(pivot_by_channel("effect") - true_effects)[::2].mean()
        < 0.6 * np.abs(ols_effects - true_effects)[::2].mean()
    )
    assert (
        pivot_by_channel("own_weight")[::2].mean()
        < 0.5
        < 0.85
        < pivot_by_channel("own_weight")[1::2].mean()
    )
    assert pivot_by_channel("std_dev")[1, 0] > 2 * pivot_by_channel("std_dev")[3, 0]


def test_hierarchical_model_fits_every_advertiser_with_model_rows(spark, data_dir):
    result = rows_of(hierarchical_mix_model(spark, data_dir))
    advertiser_ids = [key for key, rows in plain.series(data_dir).items() if len(rows)]
    keys = sorted((row["advertiser_id"], row["channel"]) for row in result)
    assert keys == sorted(
        (key, channel) for key in advertiser_ids for channel in CHANNELS
    )
    assert all(
        row["lower_bound"] < row["effect"] < row["upper_bound"] for row in result
    )
    assert all(row["converged"] for row in result)


def test_hierarchical_model_reports_non_convergence(spark, awkward_dir):
    result = rows_of(
        fit_hierarchical_model(load_model_rows(spark, awkward_dir), max_passes=1)
    )
    assert result and not any(row["converged"] for row in result)


def test_imputation_fills_sales_for_every_campaign_day(spark, data_dir):
    result = impute_missing_sales(spark, data_dir)
    query = f"""
        WITH spine AS ({load_sql("spine")}),
        days AS (
            SELECT advertiser_id, unnest(generate_series(first, max(date), INTERVAL 1 DAY)) AS date
            FROM spine
            JOIN (SELECT advertiser_id, min(airing_date) AS first FROM airings GROUP BY ALL)
            USING (advertiser_id)
            GROUP BY advertiser_id, first
            HAVING count(sales) > 0
        )
        SELECT advertiser_id, date::DATE AS date,
               CASE WHEN sales IS NULL THEN 'missing'
                    WHEN count(sales) OVER (PARTITION BY advertiser_id ORDER BY date) % 10 = 0
                    THEN 'test' ELSE 'train' END AS split_name,
               sales AS reported_sales
        FROM days LEFT JOIN spine USING (advertiser_id, date)
    """
    assert_matches_sql(result.drop("estimated_sales", "filled_sales"), data_dir, query)
    for row in rows_of(result):
        source_column = (
            "estimated_sales" if row["split_name"] == "missing" else "reported_sales"
        )
        assert np.isfinite(row["estimated_sales"]) and row["filled_sales"] == float(
            row[source_column]
        )


def test_imputation_beats_linear_interpolation_on_holdout(spark, sample_dir):
    error_ratios = []
    result = to_pandas(impute_missing_sales(spark, sample_dir)).sort_values("date")
    for _, rows in result.groupby("advertiser_id"):
        train_idx, test_idx = (
            np.flatnonzero(rows["split_name"] == split) for split in ("train", "test")
        )
        sales = rows["reported_sales"].to_numpy(float)
        predictions = rows["estimated_sales"].iloc[test_idx], np.interp(
            test_idx, train_idx, sales[train_idx]
        )
        model_error, baseline_error = (
            np.abs(predicted - sales[test_idx]).sum() for predicted in predictions
        )
        if len(test_idx) >= 3 and baseline_error:
            error_ratios.append(model_error / baseline_error)
    assert len(error_ratios) >= 30 and np.median(error_ratios) <= 0.65


def test_holdout_sales_do_not_leak_into_imputation(spark, awkward_dir):
    feeds = read_feeds(spark, awkward_dir)
    baseline = rows_of(
        impute_sales(feeds).where("advertiser_id = 1 AND split_name = 'test'")
    )
    factor = when(col("kpi_date").isin([row["date"] for row in baseline]), 0).otherwise(
        1
    )
    sales = (col("sales") * factor).cast("decimal(18,2)")
    perturbed_df = impute_sales(
        feeds._replace(kpi=feeds.kpi.withColumn("sales", sales))
    )
    estimates_by_date = dict(
        perturbed_df.where("advertiser_id = 1")
        .select("date", "estimated_sales")
        .collect()
    )
    assert baseline and all(
        estimates_by_date[row["date"]] == row["estimated_sales"] for row in baseline
    )
