"""Identify networks whose spend is associated with higher sales, even with more networks than days.

An advertiser with few networks is fitted in a single task. Otherwise its networks are salted into
blocks and the dual problem is solved, whose variables are the daily residuals. A network's weight
depends only on the residuals, so each block emits only sums by day, and Newton's method on those
sums converges in a few passes (Li, Sun and Toh, "A highly efficient semismooth Newton augmented
Lagrangian method for solving Lasso problems", 2018). Both solvers reach the same optimum.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull

from mixprep.functions.airings import effective_cost
from mixprep.functions.numbers import sum_money
from mixprep.models.design import MIN_ROWS, DailyColumns, per_advertiser, has_variance
from mixprep.operators.daily import group_by_day, union_tables
from mixprep.operators.joins import find_skewed_keys, explode_salts, with_salt
from mixprep.operators.spine import join_daily_sales, is_sales_day
from mixprep.session import materialize
from mixprep.sources.tables import read_feeds
from mixprep.vocabulary import ADVERTISER_KEY

# L1 and L2 penalties on the weights.
LASSO, RIDGE = 0.1, 0.05

# The single-task solver stops once the weights are provably within this distance of the optimum.
_TOLERANCE = 1e-7
# The block solver stops once no residual changes by more than this.
_CONVERGENCE_TOLERANCE = 1e-10

_SCHEMA = "network string, cost decimal(28,2), weight double, sales_per_dollar double"
# The next trial residuals, plus the best residuals so far and their loss.
_SOLVER_STATE_SCHEMA = "date date, sales double, trial double, best double, loss double"
# Marks an unused day index in a block's partial sums.
_NO_DAY_SENTINEL = -1


class _Spend:
    """Sparse cost matrix for a subset of an advertiser's networks, scaled to unit variance."""

    def __init__(self, rows: DailyColumns) -> None:
        self.is_day = ~np.isnan(rows["sales"])
        self.days, self.sales = rows["day"][self.is_day], rows["sales"][self.is_day]
        is_cost_row = ~self.is_day & np.isin(rows["day"], self.days)
        self._names, first_idx, self.network = np.unique(
            rows["network"][is_cost_row], True, True
        )
        self.day = np.searchsorted(self.days, rows["day"][is_cost_row])
        self._amounts = rows["cost"][is_cost_row]

        costs = self._amounts.astype(float)
        n_days = len(self.days)
        n_zero_days = n_days - np.bincount(self.network)
        mean = np.bincount(self.network, costs) / n_days
        sum_squares = (
            np.bincount(self.network, (costs - mean[self.network]) ** 2)
            + n_zero_days * mean**2
        )
        cost_varies = (
            np.bincount(self.network, costs != costs[first_idx][self.network]) > 0
        )
        self._spread = np.where(
            (n_zero_days > 0) | cost_varies, np.sqrt(sum_squares / n_days), np.inf
        )
        self.scaled = costs / self._spread[self.network]

    def fitted(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.day, self.scaled * weights[self.network], len(self.days)
        )

    def pull(self, residuals: np.ndarray) -> np.ndarray:
        """Return each network's negative gradient of the mean squared error, less the L1 penalty."""
        dot_products = np.bincount(self.network, self.scaled * residuals[self.day])
        return 2 * dot_products / len(self.days) - LASSO

    def weights_at(self, residuals: np.ndarray) -> np.ndarray:
        return np.maximum(self.pull(residuals), 0) / (2 * RIDGE)

    def effects(self, weights: np.ndarray) -> Iterator[tuple]:
        """Return a ``_SCHEMA`` row for each network whose cost varies."""
        total_costs = np.zeros(len(self._names), object)
        np.add.at(total_costs, self.network, self._amounts)
        columns = (
            self._names,
            total_costs,
            weights,
            weights * self.sales.std() / self._spread,
        )
        return zip(*(column[self._spread < np.inf] for column in columns))


def network_sales_effects(
    spark: SparkSession, data_dir: str, networks_per_task: int = 2_000
) -> DataFrame:
    """Fit a non-negative elastic net per advertiser and return each network's ``weight``.

    Daily sales are regressed on weekday and network costs, with sales and costs scaled to unit
    variance. Most weights are exactly 0. Only days with sales from the first airing onward are
    used. An advertiser needs 30 such days and non-constant sales; a network needs non-constant cost.

    ``networks_per_task`` sets the approximate block size and does not affect the result.
    """
    feeds = read_feeds(spark, data_dir)
    cost = sum_money(effective_cost()).alias("cost")
    # Keep the input sparse: only days on which a network aired, never the full day-network grid.
    aired_df = materialize(
        group_by_day(feeds.airings, (*ADVERTISER_KEY, "network")).agg(cost)
    )
    daily_df = join_daily_sales(
        aired_df.groupBy(*ADVERTISER_KEY).agg(F.min("date").alias("date")), feeds.kpi
    )
    sales_df = daily_df.filter(is_sales_day()).select(
        *ADVERTISER_KEY, "date", col("sales").cast("double")
    )
    costs_df = aired_df.filter(isnotnull("network") & (col("cost") != 0))

    networks_df = costs_df.select(*ADVERTISER_KEY, "network").distinct()
    skewed_keys_df = materialize(
        find_skewed_keys(networks_df, ADVERTISER_KEY, at_most=networks_per_task)
    )

    def join_skewed_keys(rows: DataFrame, how: str = "left_semi") -> DataFrame:
        return rows.join(broadcast(skewed_keys_df), list(ADVERTISER_KEY), how)

    effects_df = per_advertiser(
        join_skewed_keys(union_tables([costs_df, sales_df]), "left_anti"),
        _fit_elastic_net,
        _SCHEMA,
    )
    if skewed_keys_df.isEmpty():
        return effects_df
    return effects_df.unionByName(
        _fit_in_blocks(
            join_skewed_keys(costs_df), join_skewed_keys(sales_df), skewed_keys_df
        )
    )


def _fit_elastic_net(rows: DailyColumns) -> Iterable[tuple]:
    """Fit the weights by accelerated projected gradient descent."""
    spend = _Spend(rows)
    if not _is_fittable(spend.sales):
        return ()
    sales = spend.sales / spend.sales.std()
    weights = lookahead = np.zeros(spend.network.max(initial=-1) + 1)
    # Each scaled cost has unit variance, which bounds the curvature.
    min_curvature = 2 * RIDGE
    max_curvature = 2 * RIDGE + 2 * len(weights)
    momentum = 1 - 2 / (1 + np.sqrt(max_curvature / min_curvature))
    # Rounding can defeat the convergence check on extreme values, but this many steps always suffice.
    for _ in range(int(100 * np.sqrt(max_curvature / min_curvature))):
        residuals = _subtract_weekday_means(sales - spend.fitted(lookahead), spend.days)
        step = (spend.pull(residuals) - 2 * RIDGE * lookahead) / max_curvature
        prev_weights = weights
        weights = np.maximum(lookahead + step, 0)
        if (
            2 * max_curvature / min_curvature * np.linalg.norm(weights - lookahead)
            <= _TOLERANCE
        ):
            break
        lookahead = weights + momentum * (weights - prev_weights)
    return spend.effects(weights)


def _fit_in_blocks(
    costs: DataFrame, sales: DataFrame, skewed_keys_df: DataFrame
) -> DataFrame:
    salted_df = materialize(with_salt(costs, skewed_keys_df, "network"))

    def apply_per_block(state_df: DataFrame, func: Callable, schema: str) -> DataFrame:
        input_df = union_tables([salted_df, explode_salts(state_df, skewed_keys_df)])
        return per_advertiser(input_df, func, schema, apart_by=["salt"])

    state_df = materialize(
        per_advertiser(sales, _init_solver_state, _SOLVER_STATE_SCHEMA)
    )
    while not state_df.filter(
        F.abs(col("trial") - col("best")) > _CONVERGENCE_TOLERANCE
    ).isEmpty():
        sums_df = apply_per_block(
            state_df, _compute_block_sums, "one int, other int, value double"
        )
        sums_df = sums_df.groupBy(*ADVERTISER_KEY, "one", "other").agg(
            F.sum("value").alias("value")
        )
        state_df = materialize(
            per_advertiser(
                union_tables([state_df, sums_df]),
                _take_newton_step,
                _SOLVER_STATE_SCHEMA,
            )
        )
    return apply_per_block(state_df, _compute_block_effects, _SCHEMA)


def _init_solver_state(rows: DailyColumns) -> Iterator[tuple]:
    """Initialise the solver state with the residuals of a weekday-only model."""
    days, sales = rows["day"], rows["sales"]
    if _is_fittable(sales):
        for row in zip(
            days.tolist(), sales, _subtract_weekday_means(sales / sales.std(), days)
        ):
            yield *row, 0.0, np.inf


def _compute_block_sums(rows: DailyColumns) -> Iterator[tuple]:
    """Yield a block's partial sums: squared weights, daily fitted values and day-by-day Gram matrix."""
    if not len((spend := _Spend(rows)).days):
        return
    weights = spend.weights_at(rows["trial"][spend.is_day])
    active_costs = np.zeros((len(spend.days), len(weights)))
    active_costs[spend.day, spend.network] = spend.scaled
    active_costs = active_costs[:, weights > 0]
    gram = active_costs @ active_costs.T
    yield _NO_DAY_SENTINEL, _NO_DAY_SENTINEL, weights @ weights
    yield from (
        (day, _NO_DAY_SENTINEL, fitted)
        for day, fitted in enumerate(spend.fitted(weights))
    )
    yield from zip(*gram.nonzero(), gram[gram != 0])


def _take_newton_step(rows: DailyColumns) -> Iterator[tuple]:
    """Take a Newton step on the dual loss, or halve the previous step if it increased the loss."""
    is_state_row = ~np.isnan(rows["sales"])
    sales, trial, best = (
        rows[name][is_state_row] for name in ("sales", "trial", "best")
    )
    days = rows["day"][is_state_row].astype(int)
    best_loss = rows["loss"][is_state_row][0]
    sums = np.zeros((len(days) + 1, len(days) + 1))
    n_days = len(days)
    row_idx, col_idx = (
        rows[name][~is_state_row].astype(int) for name in ("one", "other")
    )
    sums[row_idx, col_idx] = rows["value"][~is_state_row]

    target = _subtract_weekday_means(sales / sales.std(), days)
    loss = (
        trial @ (trial - 2 * target) / n_days
        + RIDGE * sums[_NO_DAY_SENTINEL, _NO_DAY_SENTINEL]
    )
    if loss > best_loss:
        trial = (best + trial) / 2
    else:
        gram = sums[:n_days, :n_days]
        for axis in (0, 1):
            gram = np.apply_along_axis(_subtract_weekday_means, axis, gram, days)
        gradient = (
            trial
            - target
            + _subtract_weekday_means(sums[:n_days, _NO_DAY_SENTINEL], days)
        )
        hessian = np.eye(n_days) + gram / (n_days * RIDGE)
        best = trial
        best_loss = loss
        trial = trial - np.linalg.solve(hessian, gradient)
    for row in zip(days.tolist(), sales, trial, best):
        yield *row, best_loss


def _compute_block_effects(rows: DailyColumns) -> Iterable[tuple]:
    spend = _Spend(rows)
    return (
        spend.effects(spend.weights_at(rows["trial"][spend.is_day]))
        if len(spend.days)
        else ()
    )


def _is_fittable(sales: np.ndarray) -> bool:
    return len(sales) >= MIN_ROWS and has_variance(sales)


def _subtract_weekday_means(values: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Demean the values by weekday, which is equivalent to fitting one intercept per weekday."""
    weekday = days % 7
    return (
        values - np.bincount(weekday, values)[weekday] / np.bincount(weekday)[weekday]
    )
