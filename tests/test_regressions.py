"""Test models that have an exact solution against textbook reference implementations."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from mixprep.models import networks
from mixprep.models.ad_length import ad_length_regression
from mixprep.models.algebra import two_sided_p_value
from mixprep.models.carryover import adstock_decay_search
from mixprep.models.collinearity import (
    prune_collinear_channels,
    variance_inflation_factors,
)
from mixprep.models.constrained import nonnegative_mix_regression, ridge_mix_regression
from mixprep.models.networks import network_sales_effects
from mixprep.models.planning import (
    budget_reallocation,
    channel_contributions,
    weekly_sales_decomposition,
)
from mixprep.models.pooled import pooled_mix_regression
from mixprep.models.regression import (
    fit_models,
    mix_regression,
    mix_regression_diagnostics,
)
from mixprep.models.reliability import bootstrap_channel_intervals, rolling_backtest
from mixprep.plans.matrices.from_feeds import build_feed_matrix
from mixprep.sources.published import read_published
from mixprep.sources.tables import read_feeds
from mixprep.sql_text import load_sql
from tests import plain_models as plain
from tests.support import (
    assert_same_rows,
    query_duckdb,
    rows_of,
    read_table_rows,
    write_tables,
)


def assert_result(df, expected):
    """Assert that a DataFrame matches the expected tuples, given in its column order."""
    native_rows = [
        [v.item() if isinstance(v, np.generic) else v for v in row] for row in expected
    ]
    expected_rows = [dict(zip(df.columns, row, strict=True)) for row in native_rows]
    assert_same_rows(rows_of(df), expected_rows, rel=1e-7, near_zero=1e-13)


def group_by_advertiser(df):
    return {
        int(key): rows
        for key, rows in df.toArrow().to_pandas().groupby("advertiser_id")
    }


def test_edge_case_data_covers_every_fit_status(awkward_dir):
    statuses = {plain.status(rows) for rows in plain.series(awkward_dir).values()}
    assert statuses == {"fitted", "too_few_rows", "flat_kpi", "collinear"}


def test_mix_regression(spark, data_dir, tmp_path):
    expected = []
    for key, rows, terms in plain.get_fitted_series(data_dir):
        x = plain.build_design_matrix(rows, terms)
        y = rows["kpi_log"].to_numpy()
        for term, coef, std_error in zip(
            ["intercept", *terms],
            plain.solve_least_squares(x, y),
            plain.std_errors(x, y),
        ):
            expected.append(
                (
                    key,
                    term,
                    coef,
                    std_error,
                    plain.compute_p_value(coef / std_error, len(x) - x.shape[1]),
                )
            )
    assert_result(mix_regression(spark, data_dir, tmp_path), expected)
    assert_result(read_published(spark, f"{tmp_path}/coefficients"), expected)

    series = plain.series(data_dir)
    statuses = [(key, plain.status(rows), len(rows)) for key, rows in series.items()]
    not_fitted = [row for row in statuses if row[1] != "fitted"]
    assert_result(read_published(spark, f"{tmp_path}/not_fitted"), not_fitted)


def test_diagnostics(spark, data_dir):
    expected = []
    for key, rows in plain.series(data_dir).items():
        status, metrics = plain.status(rows), [None] * 4
        if status == "fitted":
            x = plain.build_design_matrix(rows, plain.select_varying_regressors(rows))
            y = rows["kpi_log"].to_numpy()
            residuals = y - x @ plain.solve_least_squares(x, y)
            rss, (n, k) = residuals @ residuals, x.shape
            r_squared = 1 - rss / (n * y.var())
            adj_r_squared = 1 - (1 - r_squared) * (n - 1) / (n - k)
            durbin_watson = np.sum(np.diff(residuals) ** 2) / rss
            metrics = [
                r_squared,
                adj_r_squared,
                math.sqrt(rss / (n - k)),
                durbin_watson,
            ]
        expected.append((key, status, len(rows), *metrics))
    assert_result(mix_regression_diagnostics(spark, data_dir), expected)


def test_durbin_watson_is_null_for_exact_fit(spark, awkward_dir):
    matrix_df = build_feed_matrix(read_feeds(spark, awkward_dir)).where(
        "advertiser_id = 1"
    )
    exact_fit_df = matrix_df.withColumn("kpi_log", 5 + 0.25 * matrix_df["national_log"])
    (model,) = rows_of(fit_models(exact_fit_df))
    assert model["durbin_watson"] is None
    assert model["r_squared"] == pytest.approx(1)
    assert dict(zip(model["term"], model["coefficient"]))[
        "national_log"
    ] == pytest.approx(0.25)


@pytest.mark.parametrize("freedom", [1, 2, 14, 700, 20_000])
def test_p_values_are_accurate_in_the_tail(freedom):
    for t in (0, 1e-9, -0.7, 2.999, 3.0, -6.5, 9, 1e4):
        assert two_sided_p_value(t, freedom) == pytest.approx(
            plain.compute_p_value(t, freedom), 1e-7, 0
        )


def test_variance_inflation_factors(spark, data_dir):
    expected = [
        (key, term, None if math.isinf(vif) else vif, math.isinf(vif))
        for key, rows in plain.series(data_dir).items()
        if len(rows) >= 30
        for term, vif in plain.compute_vifs(
            rows, plain.select_varying_regressors(rows)
        ).items()
    ]
    assert_result(variance_inflation_factors(spark, data_dir), expected)


def test_prune_collinear_channels(spark, data_dir):
    def prune(rows, terms, step):
        vifs = plain.compute_vifs(rows, terms)
        channels = [term for term in terms if term in plain.CHANNEL_TERMS]
        max_vif = max((vifs[term] for term in channels), default=0)
        if max_vif <= 5:
            return [(term, None, vifs[term]) for term in channels]
        dropped = [term for term in channels if math.isclose(vifs[term], max_vif)][-1]
        remaining = prune(rows, [term for term in terms if term != dropped], step + 1)
        return [(dropped, step, None if math.isinf(max_vif) else max_vif), *remaining]

    expected = [
        (key, *outcome)
        for key, rows in plain.series(data_dir).items()
        if len(rows) >= 30
        for outcome in prune(rows, plain.select_varying_regressors(rows), 1)
    ]
    assert_result(prune_collinear_channels(spark, data_dir), expected)


def test_ridge_regression(spark, data_dir):
    def fit_ridge(x, y, penalty, std):
        penalty_rows = np.diag(std * math.sqrt(penalty * len(x)))
        return plain.solve_least_squares(
            np.vstack([x, penalty_rows]), np.append(y, np.zeros(len(std)))
        )

    expected = []
    for key, rows in plain.series(data_dir).items():
        if plain.status(rows) in ("fitted", "collinear"):
            terms = plain.select_varying_regressors(rows)
            x, y = plain.build_design_matrix(rows, terms), rows["kpi_log"].to_numpy()
            split, std = len(x) * 4 // 5, x.std(axis=0)
            holdout_mse = {
                p: np.mean(
                    (y[split:] - x[split:] @ fit_ridge(x[:split], y[:split], p, std))
                    ** 2
                )
                for p in (10.0, 1.0, 0.1, 0.01, 0.001)
            }
            penalty = min(holdout_mse, key=holdout_mse.get)
            estimates = zip(["intercept", *terms], fit_ridge(x, y, penalty, std))
            expected += [
                (key, term, penalty, coefficient) for term, coefficient in estimates
            ]
    assert_result(ridge_mix_regression(spark, data_dir), expected)


def test_nonnegative_fit_satisfies_kkt_conditions(spark, data_dir):
    results = group_by_advertiser(nonnegative_mix_regression(spark, data_dir))
    for key, rows, terms in plain.get_fitted_series(data_dir):
        actual = results.pop(key).set_index("term")["coefficient"]
        assert sorted(actual.index) == sorted(["intercept", *terms])
        coefs = actual[["intercept", *terms]]
        x = plain.build_design_matrix(rows, terms)
        gradient = (
            x.T
            @ (x @ coefs.to_numpy() - rows["kpi_log"].to_numpy())
            / np.linalg.norm(x, axis=0)
        )
        constrained = coefs.index.isin(plain.CHANNEL_TERMS)
        at_bound = constrained & (coefs == 0).to_numpy()
        assert (coefs[constrained] >= 0).all()
        assert np.abs(gradient[~at_bound]).max() < 1e-9
        assert (gradient[at_bound] > -1e-9).all()
    assert not results


def test_pooled_regression_matches_ols_with_advertiser_dummies(spark, data_dir):
    groups = [rows for rows in plain.series(data_dir).values() if len(rows)]
    expected = []
    if groups:
        terms = [
            t
            for t in plain.REGRESSORS[1:]
            if any(t in plain.select_varying_regressors(g) for g in groups)
        ]
        rows = pd.concat(groups)
        dummies = pd.get_dummies(rows["advertiser_id"]).to_numpy(float)
        x = np.column_stack([rows[terms].fillna(math.log(0.0001)), dummies])
        slopes = zip(terms, plain.solve_least_squares(x, rows["kpi_log"]))
        expected = [(term, slope, len(rows), len(groups)) for term, slope in slopes]
    assert_result(pooled_mix_regression(spark, data_dir), expected)


def test_pooled_regression_is_empty_for_perfectly_collinear_channels(
    spark, awkward_dir, tmp_path
):
    tables = {
        name: read_table_rows(awkward_dir, name)
        for name in ("airings", "kpi", "vehicles")
    }
    for row in tables["vehicles"]:
        row["hulu_spend"] = row["vod_spend"]
    assert pooled_mix_regression(spark, write_tables(tmp_path, **tables)).isEmpty()


def test_ad_length_regression(spark, data_dir):
    matrix_df = (
        query_duckdb(data_dir, load_sql("ad_length_matrix")).to_pandas().dropna()
    )
    expected = []
    for key, rows in matrix_df.groupby("advertiser_id"):
        counts = rows.pivot(index="date", columns="ad_length", values="indvar")
        counts = counts.loc[:, ((counts > 0).sum() >= 10) & (counts.nunique() > 1)]
        y = rows.groupby("date")["kpi_raw"].first().to_numpy(float)
        weekdays = pd.get_dummies([date.weekday() for date in counts.index])
        x = np.column_stack([counts, weekdays]).astype(float)
        length_indices = range(counts.shape[1])
        vifs = [
            plain.inflation(np.delete(x, n, axis=1), x[:, n]) for n in length_indices
        ]
        if len(x) - x.shape[1] >= 10 and len(set(y)) > 1 and math.inf not in vifs:
            estimates = zip(
                counts.columns, plain.solve_least_squares(x, y), plain.std_errors(x, y)
            )
            expected += [
                (key, length, len(y), coef, std_error)
                for length, coef, std_error in estimates
            ]
    assert_result(ad_length_regression(spark, data_dir), expected)


def test_channel_contributions(spark, data_dir):
    expected = []
    for key, rows, terms in plain.get_fitted_series(data_dir):
        coefs = plain.coefficients(rows, terms)
        predicted = np.exp(plain.build_design_matrix(rows, terms) @ coefs)
        for term in set(terms) & set(plain.CHANNEL_TERMS):
            x_zero_spend = plain.build_design_matrix(
                rows.assign(**{term: math.log(0.0001)}), terms
            )
            incremental_sales = (predicted - np.exp(x_zero_spend @ coefs)).sum()
            channel = term.removesuffix("_log")
            cost = rows[f"{channel}_raw"].sum()
            expected.append(
                (key, channel, cost, incremental_sales, incremental_sales / float(cost))
            )
    assert_result(channel_contributions(spark, data_dir), expected)


def test_weekly_decomposition_sums_to_sales_and_matches_path_integral(spark, data_dir):
    nodes, weights = np.polynomial.legendre.leggauss(30)
    expected = []
    for key, rows, terms in plain.get_fitted_series(data_dir):
        coefs = pd.Series(plain.coefficients(rows, terms), ["intercept", *terms])
        fitted_log = plain.build_design_matrix(rows, terms) @ coefs
        log_deltas = rows[plain.CHANNEL_TERMS] - math.log(0.0001)
        lifts = (log_deltas * coefs.reindex(plain.CHANNEL_TERMS)).fillna(0)
        media_lift = lifts.sum(axis=1).to_numpy()
        mean_sales = (
            np.exp(fitted_log[:, None] - np.outer(media_lift, nodes + 1) / 2)
            @ weights
            / 2
        )
        components = lifts.mul(mean_sales, axis=0)
        components.insert(0, "base", np.exp(fitted_log - media_lift))
        components["unexplained"] = rows["kpi_raw"].astype(float) - components.sum(
            axis=1
        )
        week_starts = rows["date"].map(lambda date: date - dt.timedelta(date.weekday()))
        for week_start, week in components.groupby(week_starts):
            expected.append(
                (key, week_start, rows["kpi_raw"][week.index].sum(), *week.sum())
            )
    assert_result(weekly_sales_decomposition(spark, data_dir), expected)


def test_budget_reallocation_matches_bisection(spark, data_dir):
    expected = []
    for key, rows, terms in plain.get_fitted_series(data_dir):
        slopes = pd.Series(plain.coefficients(rows, terms)[1:], terms).filter(
            plain.CHANNEL_TERMS
        )
        effects = slopes[slopes > 0].rename(lambda term: term.removesuffix("_log"))
        current = np.array(
            [float(rows[f"{name}_raw"].sum()) / len(rows) for name in effects.index]
        )
        low, high = 0.0, 1e18
        for _ in range(200):
            mid = (low + high) / 2
            proposed = np.clip(
                effects.to_numpy() * mid - 0.0001, current * 0.5, current * 1.5
            )
            low, high = (mid, high) if proposed.sum() < current.sum() else (low, mid)
        expected += [
            (key, *allocation) for allocation in zip(effects.index, current, proposed)
        ]
    assert_result(budget_reallocation(spark, data_dir), expected)


def test_rolling_backtest(spark, data_dir):
    expected = []
    for key, rows in plain.series(data_dir).items():
        months = rows["date"].map(lambda date: date.replace(day=1))
        for month in set(months):
            train, test = rows[months < month], rows[months == month]
            if plain.status(train) == "fitted":
                terms = plain.select_varying_regressors(train)
                model_pred = plain.build_design_matrix(
                    test, terms
                ) @ plain.coefficients(train, terms)
                predictions = (model_pred, train["kpi_log"].mean())
                rmses = [
                    math.sqrt(((test["kpi_log"] - pred) ** 2).mean())
                    for pred in predictions
                ]
                expected.append((key, month, len(train), len(test), *rmses))
    assert_result(rolling_backtest(spark, data_dir), expected)


def test_adstock_decay_search(spark, data_dir):
    spine_df = (
        query_duckdb(data_dir, load_sql("spine")).to_pandas().dropna(subset="sales")
    )
    costs_df = query_duckdb(data_dir, load_sql("channel_costs")).to_pandas()
    expected = []
    for (key, channel), spend_df in costs_df.groupby(["advertiser_id", "channel"]):
        sales_df = spine_df[spine_df["advertiser_id"] == key]
        if len(sales_df) < 30 or sales_df["sales"].nunique() == 1:
            continue
        ordinals = (
            df["date"].map(dt.date.toordinal).to_numpy() for df in (sales_df, spend_df)
        )
        lags = np.subtract.outer(*ordinals)
        weights = [np.where(lags >= 0, (n / 10) ** np.abs(lags), 0) for n in range(10)]
        adstocks = [weight @ spend_df["cost"].to_numpy() for weight in weights]
        if len(set(adstocks[0])) > 1:
            scores = [
                np.corrcoef(adstock, sales_df["sales"].to_numpy(float))[0, 1]
                for adstock in adstocks
            ]
            best = next(
                n for n, score in enumerate(scores) if score >= max(scores) - 1e-9
            )
            expected.append((key, channel, len(sales_df), best / 10, scores[best]))
    assert_result(adstock_decay_search(spark, data_dir), expected)


def test_bootstrap_bounds_approximate_reference_percentiles(spark, data_dir):
    results = group_by_advertiser(bootstrap_channel_intervals(spark, data_dir))
    rng = np.random.default_rng(5)
    within_tolerance = []
    for key, rows, terms in plain.get_fitted_series(data_dir):
        x = plain.build_design_matrix(rows, terms)
        y = rows["kpi_log"].to_numpy()
        week_ids = (
            rows["date"].map(lambda date: date.toordinal() - date.weekday()).to_numpy()
        )
        weeks = [np.flatnonzero(week_ids == week_id) for week_id in set(week_ids)]
        refits = []
        while len(refits) < 1500:
            sample_idx = np.concatenate(
                [weeks[n] for n in rng.integers(len(weeks), size=len(weeks))]
            )
            solution, _, rank, _ = np.linalg.lstsq(
                x[sample_idx], y[sample_idx], rcond=1e-11
            )
            if rank == x.shape[1]:
                refits.append(solution)
        refits = pd.DataFrame(refits, columns=["intercept", *terms])
        coefs = dict(zip(refits.columns, plain.solve_least_squares(x, y)))
        actual = results.pop(key)
        assert sorted(actual["term"]) == sorted(set(terms) & set(plain.CHANNEL_TERMS))
        for row in actual.itertuples():
            assert row.coefficient == pytest.approx(coefs[row.term])
            lower_quantile = (refits[row.term] < row.lower_bound).mean()
            upper_quantile = (refits[row.term] < row.upper_bound).mean()
            within_tolerance.append(
                0.02 <= lower_quantile <= 0.09 and 0.91 <= upper_quantile <= 0.98
            )
    assert not results
    assert sum(within_tolerance) >= 0.98 * len(within_tolerance)


def test_bootstrap_is_deterministic(spark, awkward_dir):
    first, second = (
        rows_of(bootstrap_channel_intervals(spark, awkward_dir)) for _ in range(2)
    )
    assert_same_rows(first, second, rel=0, near_zero=0)


def test_bootstrap_error_names_advertiser_with_too_few_valid_resamples(spark, tmp_path):
    # There is only one airing, so any resample that omits its week is rank-deficient.
    dates = [dt.date(2024, 1, 1) + dt.timedelta(offset) for offset in range(42)]
    base_row = {"advertiser_id": 77, "received_at": dt.datetime(2024, 6, 1)}
    spot = {
        "airing_id": 1,
        "airing_date": dates[0],
        "airing_cost": 5,
        "local_cover_up": 1,
    }
    kpi_rows = [
        {"kpi_row_id": n, "kpi_date": dates[n], "sales": 1 + n**2 % 11}
        for n in range(42)
    ]
    data_dir = write_tables(
        tmp_path, airings=[base_row | spot], kpi=[base_row | row for row in kpi_rows]
    )
    (interval,) = rows_of(bootstrap_channel_intervals(spark, data_dir))
    assert interval["lower_bound"] < interval["upper_bound"]
    with pytest.raises(Exception, match="Advertiser 77: only"):
        rows_of(bootstrap_channel_intervals(spark, data_dir, max_draws=1_000))


def test_network_weights_match_dense_coordinate_descent(spark, data_dir):
    spine_df = query_duckdb(
        data_dir, f"FROM ({load_sql('spine')}) WHERE sales IS NOT NULL"
    ).to_pandas()
    query = f"""
        SELECT advertiser_id, airing_date AS date, network, coalesce(sum(cost), 0) AS cost
        FROM ({load_sql("valued_airings")}) WHERE network IS NOT NULL AND date IS NOT NULL
        GROUP BY ALL
    """
    spend_df = query_duckdb(data_dir, query).to_pandas()
    expected = []
    for key, rows in spine_df.groupby("advertiser_id"):
        if len(rows) < 30 or rows["sales"].nunique() == 1:
            continue
        advertiser_spend = spend_df[spend_df["advertiser_id"] == key].set_index(
            ["date", "network"]
        )["cost"]
        costs = advertiser_spend.unstack(fill_value=0).reindex(
            rows["date"], fill_value=0
        )
        costs = costs.loc[:, costs.nunique() > 1]
        xy_df = pd.DataFrame(np.column_stack([costs, rows["sales"]]).astype(float))
        std = xy_df.std(ddof=0).to_numpy()
        standardized = (
            xy_df - xy_df.groupby(rows["weekday"].to_numpy()).transform("mean")
        ) / std
        gram = (standardized.T @ standardized).to_numpy() / len(rows)
        weights = np.zeros(costs.shape[1])
        prev_weights = weights + 1
        while np.abs(weights - prev_weights).sum() > 1e-12:
            prev_weights = weights.copy()
            for j in range(len(weights)):
                residual_cov = (
                    gram[j, -1] - gram[j, :-1] @ weights + gram[j, j] * weights[j]
                )
                weights[j] = max(residual_cov - 0.05, 0) / (gram[j, j] + 0.05)
        for network, weight, scale in zip(
            costs, weights.tolist(), (std[-1] / std).tolist()
        ):
            base_row = {
                "advertiser_id": key,
                "network": network,
                "cost": sum(costs[network]),
            }
            expected.append(
                base_row | {"weight": weight, "sales_per_dollar": weight * scale}
            )
    assert_same_rows(
        rows_of(network_sales_effects(spark, data_dir)), expected, 1e-3, 1e-6
    )


def test_advertiser_with_many_networks_is_fitted_in_blocks(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(4)
    dates = pd.date_range("2024-01-01", periods=60).date
    # 20 networks air on 25 days each and 1,500 on one day each. Advertiser 2 has too few KPI days.
    schedule = [
        (day, f"regular {n}")
        for n in range(20)
        for day in rng.choice(60, 25, replace=False)
    ]
    schedule += [(n % 60, f"once {n}") for n in range(1_500)]
    costs = rng.integers(1, 500, len(schedule))
    sales = np.bincount(
        [day for day, _ in schedule[:75]], costs[:75], 60
    ) + rng.integers(300, size=60)
    airings = [
        {
            "advertiser_id": key,
            "airing_date": dates[day],
            "network": name,
            "airing_cost": int(cost),
        }
        for key, count in [(1, None), (2, None), (3, 500)]
        for (day, name), cost in zip(schedule[:count], costs)
    ]
    kpi = [
        {
            "kpi_row_id": day,
            "advertiser_id": key,
            "kpi_date": dates[day],
            "sales": int(sales[day]),
        }
        for key, count in [(1, 60), (2, 29), (3, 60)]
        for day in range(count)
    ]
    data_dir = write_tables(tmp_path, airings=airings, kpi=kpi)
    single_task_rows = rows_of(network_sales_effects(spark, data_dir))
    max_network_counts = []
    original_per_advertiser = networks.per_advertiser

    def spy_per_advertiser(rows, fit, schema, apart_by=()):
        if "network" in rows.columns:
            networks_by_group = rows.toPandas().groupby(["advertiser_id", *apart_by])[
                "network"
            ]
            max_network_counts.append(networks_by_group.nunique().max())
        return original_per_advertiser(rows, fit, schema, apart_by)

    monkeypatch.setattr(networks, "per_advertiser", spy_per_advertiser)
    blockwise_rows = rows_of(
        network_sales_effects(spark, data_dir, networks_per_task=100)
    )
    assert_same_rows(blockwise_rows, single_task_rows, 1e-4, 1e-5)
    assert (
        sum(row["weight"] > 0 for row in blockwise_rows) > 100
        and max(max_network_counts) < 130
    )
    assert len(max_network_counts) < 25
