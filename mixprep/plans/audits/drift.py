"""Find past matrix runs whose input has changed since they were requested.

A row is *in scope* for runs from the midnight after its date, and is *known* from that time or its
arrival time, whichever is later. Each metric is therefore a step function of the request time. The
job converts rows to delta events on each advertiser's timeline and looks up the running totals at
each request time, which avoids joining every run to every row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit, struct

from mixprep.functions.airings import effective_cost
from mixprep.functions.numbers import to_money, zero_if_null, total
from mixprep.functions.rows import explode_variants
from mixprep.operators.daily import dated, get_latest_rows, union_tables
from mixprep.operators.joins import salted_join
from mixprep.operators.running import with_prior_max, with_prior_sum
from mixprep.session import materialize
from mixprep.sources.tables import read_feeds, read_table
from mixprep.vocabulary import ADVERTISER_KEY

_DELTA_COLUMNS = (
    "known_cost",
    "final_cost",
    "late_airings",
    "known_sales",
    "final_sales",
)
_EVENT_KEYS = (*ADVERTISER_KEY, "at")


def run_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's cost and sales for prior days, as of the request time and as of now."""
    feeds = read_feeds(spark, data_dir)
    runs = read_table(spark, data_dir, "model_runs").select(
        "run_id", *ADVERTISER_KEY, col("requested_at").alias("at")
    )
    events = [
        _compute_airing_deltas(feeds.airings),
        _compute_sales_deltas(feeds.kpi),
        runs.select(*_EVENT_KEYS, lit(True).alias("requested")),
    ]
    timeline = materialize(
        union_tables(events)
        .groupBy(*_EVENT_KEYS)
        .agg(
            F.max("requested").alias("requested"),
            *(total(name).alias(name) for name in _DELTA_COLUMNS),
        )
    )
    request_events = with_prior_sum(
        timeline, ADVERTISER_KEY, "at", _DELTA_COLUMNS, col("requested")
    )

    def running_total(name: str) -> Column:
        value = col(f"earlier_{name}") + col(name)
        return (value if name == "late_airings" else to_money(value)).alias(name)

    totals = request_events.select(*_EVENT_KEYS, *map(running_total, _DELTA_COLUMNS))
    return salted_join(runs, totals, _EVENT_KEYS, "run_id").select(
        "run_id", *ADVERTISER_KEY, *_DELTA_COLUMNS
    )


def _in_scope_at() -> Column:
    return date_add("date", 1).cast("timestamp_ntz")


def _known_at() -> Column:
    return greatest(_in_scope_at(), col("received_at"))


def _compute_airing_deltas(airings: DataFrame) -> DataFrame:
    """Compute cost and late-airing deltas. An airing is late while in scope but not yet known."""
    deliveries = (
        dated(airings, "airing_date")
        .groupBy(*ADVERTISER_KEY, "date", "received_at")
        .agg(F.count("*").alias("airings"), F.sum(effective_cost()).alias("cost"))
    )
    count = col("airings")
    cost = to_money("cost")
    zero = to_money(lit(0))
    events = [
        {
            "at": _in_scope_at(),
            "known_cost": zero,
            "final_cost": cost,
            "late_airings": count,
        },
        {
            "at": _known_at(),
            "known_cost": cost,
            "final_cost": zero,
            "late_airings": -count,
        },
    ]
    return deliveries.select(*ADVERTISER_KEY, explode_variants(events))


def _compute_sales_deltas(kpi: DataFrame) -> DataFrame:
    """Compute sales deltas from reports that supersede all previously known ones for their day.

    A day's deltas sum to its final sales.
    """
    day_keys = [*ADVERTISER_KEY, "date"]
    reports = dated(kpi, "kpi_date").select(
        *day_keys, _known_at().alias("at"), "kpi_row_id", "sales"
    )
    arrivals = get_latest_rows(reports, [*day_keys, "at"], "kpi_row_id").select(
        *day_keys, "at", struct("kpi_row_id", "sales").alias("report")
    )
    prior_report = col("earlier_report")
    delta = to_money(zero_if_null("report.sales") - zero_if_null(prior_report["sales"]))
    zero = to_money(lit(0))
    events = [
        {"at": _in_scope_at(), "known_sales": zero, "final_sales": delta},
        {"at": col("at"), "known_sales": delta, "final_sales": zero},
    ]
    return (
        with_prior_max(arrivals, day_keys, "at", ["report"])
        .filter(prior_report.isNull() | (col("report") > prior_report))
        .select(*ADVERTISER_KEY, explode_variants(events))
    )
