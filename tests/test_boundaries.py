"""Boundary conditions of the audits and reports, checked against hand-computed results."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from mixprep import jobs
from tests.support import write_tables

RECEIVED_AT = dt.datetime(2024, 6, 1, 12)


def day(day_number):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return dt.date(2023, 12, 31) + dt.timedelta(day_number)


def result(
    spark, folder, job, *columns, airings=(), kpi=(), model_runs=(), corrections=()
):
    """Run a job on the given rows and return the selected columns as sorted rows.

    Rows default to advertiser 1 and get sequential ids in input order.
    """

    def with_defaults(rows, id_column):
        defaults = {"advertiser_id": 1, "received_at": RECEIVED_AT}
        return [defaults | {id_column: row_id} | row for row_id, row in enumerate(rows)]

    data_dir = write_tables(
        folder,
        airings=with_defaults(airings, "airing_id"),
        kpi=with_defaults(kpi, "kpi_row_id"),
        model_runs=with_defaults(model_runs, "run_id"),
        airing_corrections=with_defaults(corrections, "correction_id"),
    )
    return sorted(job(spark, data_dir).select(*columns).collect())


def make_airing_row(day_number, cost=1, **overrides):
    flags = {"local_cover_up": 0, "program_analysis": 0}
    return {"airing_date": day(day_number), "airing_cost": cost, **flags, **overrides}


def make_kpi_row(day_number, sales, **overrides):
    return {"kpi_date": day(day_number), "sales": sales, **overrides}


def test_flight_ends_after_seven_day_gap_but_not_six(spark, tmp_path):
    airings = [make_airing_row(1), make_airing_row(8), make_airing_row(16)]
    kpi = [
        make_kpi_row(1, 10),
        make_kpi_row(8, 30),
        make_kpi_row(9, 4),
        make_kpi_row(15, 8),
        make_kpi_row(16, None),
    ]
    columns = "flight_no", "start_date", "end_date", "mean_sales", "mean_sales_before"
    assert result(
        spark, tmp_path, jobs.campaign_flights, *columns, airings=airings, kpi=kpi
    ) == [
        (1, day(1), day(8), 20, None),
        (2, day(16), day(16), None, 6),
    ]


def test_exactly_five_deviations_is_not_an_outlier(spark, tmp_path):
    # The median is 100 and the median absolute deviation is 2.
    monday_sales = [Decimal("89.99"), 90, 98, 99, 100, 101, 102, 110, Decimal("110.01")]
    kpi = [make_kpi_row(1 + 7 * week, sales) for week, sales in enumerate(monday_sales)]
    columns = "date", "median_sales", "median_deviation"
    actual = result(spark, tmp_path, jobs.kpi_outlier_days, *columns, kpi=kpi)
    assert actual == [(day(1), 100, 2), (day(57), 100, 2)]


def test_kpi_gaps_are_clipped_to_campaign_date_range(spark, tmp_path):
    airings = [
        make_airing_row(3, cost=5),
        make_airing_row(12, cost=7),
        make_airing_row(12, cost=None),
    ]
    kpi = [
        make_kpi_row(1, 1),
        make_kpi_row(5, 0),
        make_kpi_row(6, 9),
        make_kpi_row(6, None),
        make_kpi_row(7, 1),
        make_kpi_row(20, 1),
    ]
    columns = "gap_start", "gap_end", "gap_days", "airing_count", "cost"
    assert result(
        spark, tmp_path, jobs.kpi_gaps, *columns, airings=airings, kpi=kpi
    ) == [
        (day(3), day(4), 2, 1, 5),
        (day(6), day(6), 1, 0, 0),
        (day(8), day(12), 5, 2, 7),
    ]


def test_row_received_at_request_time_counts_as_known(spark, tmp_path):
    late_arrival = {"received_at": RECEIVED_AT + dt.timedelta.resolution}
    request_day_airing = make_airing_row(153, cost=100)
    tables = {
        "airings": [
            make_airing_row(1, cost=5),
            make_airing_row(2, cost=7, **late_arrival),
            request_day_airing,
        ],
        "kpi": [make_kpi_row(1, 10), make_kpi_row(1, 12, **late_arrival)],
        "model_runs": [{"requested_at": RECEIVED_AT}],
    }
    columns = "known_cost", "final_cost", "late_airings", "known_sales", "final_sales"
    assert request_day_airing["airing_date"] == RECEIVED_AT.date()
    assert result(spark, tmp_path, jobs.run_input_drift, *columns, **tables) == [
        (5, 12, 1, 10, 12)
    ]


def test_network_rank_ties_are_broken_by_code_point(spark, tmp_path):
    # UTF-16 ordering would swap the last two names.
    tied_networks = ["", "Z", "a", "～", "\U0001f4fa"]
    airings = [make_airing_row(1, 10, network=name) for name in reversed(tied_networks)]
    airings += [
        make_airing_row(1, 50, network="zz"),
        make_airing_row(1, -5, network="refunded"),
    ]
    columns = "cost_rank", "network", "cost_share"
    actual = result(spark, tmp_path, jobs.top_network_cuts, *columns, airings=airings)
    assert actual == [
        (1, "zz", 0.5),
        *((rank, name, 0.1) for rank, name in enumerate(tied_networks[:4], 2)),
    ]


def test_controls_must_launch_after_treated_launch_and_both_compared_dates(
    spark, tmp_path
):
    # Advertiser id -> (launch day, log2 of sales on days 7, 9, 10 and 11).
    series = {
        1: (10, [0, 0, 3, 5]),
        2: (10, [None, 4, 5, None]),
        3: (11, [2, 1, 3, 9]),
        4: (None, [None, 2, 2, 3]),
        5: (3, [9, 0, 9, 0]),
    }
    airings = [
        make_airing_row(launch_day, advertiser_id=key)
        for key, (launch_day, _) in series.items()
        if launch_day
    ]
    kpi = [
        make_kpi_row(
            day_number, 0 if exponent is None else 2**exponent, advertiser_id=key
        )
        for key, (_, exponents) in series.items()
        for day_number, exponent in zip((7, 9, 10, 11), exponents)
    ]
    actual = result(
        spark, tmp_path, jobs.campaign_launch_lift, "*", airings=airings, kpi=kpi
    )
    actual_log2 = [
        (*row[:2], *(value / math.log(2) for value in row[2:])) for row in actual
    ]
    # On launch day the three changes are 3, 1 and 6, and the control mean is 1 for each.
    expected = [
        (-3, 1, 0, 1, -1),
        (-2, 1, -2, 0, -2),
        (0, 3, 10 / 3, 1, 7 / 3),
        (1, 1, 5, 1, 4),
    ]
    assert actual_log2 == list(map(pytest.approx, expected))


def test_share_of_voice_counts_competitors_only_on_advertisers_networks(
    spark, tmp_path
):
    def make_spot(advertiser_id, day_number, network, impressions, **overrides):
        return make_airing_row(
            day_number,
            advertiser_id=advertiser_id,
            network=network,
            impressions=impressions,
            **overrides
        )

    older_version = {"airing_id": 0, "received_at": dt.datetime(2024, 1, 1)}
    airings = [
        make_spot(1, 1, "A", 30),
        make_spot(1, 1, "a", 999, **older_version),
        make_spot(1, 2, "", 10),
    ]
    airings += [
        make_spot(2, 1, "A", 10),
        make_spot(3, 1, "", 60),
        make_spot(2, 2, "a", 500),
        make_spot(2, 3, "A", 8),
    ]
    airings += [make_spot(2, 4, None, 5), make_spot(2, 4, "A", -5)]
    airings += [make_spot(4, 1, "B", 2**62), make_spot(5, 1, "B", 1)]
    kpi = [
        *(make_kpi_row(day_number, None) for day_number in range(5)),
        make_kpi_row(1, 1, advertiser_id=4),
    ]
    assert result(
        spark, tmp_path, jobs.share_of_voice, "*", airings=airings, kpi=kpi
    ) == [
        (1, day(1), 22.5, 22.5, 0.5),
        (1, day(2), 2.5, 0, 1),
        (1, day(3), 0, 6, 0),
        (1, day(4), 0, 0, None),
        (4, day(1), 2**62, 1, 1),
    ]


def test_price_benchmark_uses_other_advertisers_in_same_market(spark, tmp_path):
    def make_spot(advertiser_id, cost, impressions, day_number=1, **overrides):
        market = {"network": "A", "daypart": "prime", "ad_length": 30, **overrides}
        return make_airing_row(
            day_number,
            cost,
            advertiser_id=advertiser_id,
            impressions=impressions,
            **market
        )

    airings = [
        make_spot(1, 30, 100),
        make_spot(2, 10, 100),
        make_spot(3, 50, 300),
        make_spot(3, 0, 900),
    ]
    airings += [
        make_spot(1, 7, 10, ad_length=15),
        make_spot(1, 5, 10, daypart=None),
        make_spot(2, 9, 9, 92),
    ]
    columns = "advertiser_id", "spot_count", "cost", "compared_count", "benchmark_cost"
    columns += ("price_index",)
    actual = result(spark, tmp_path, jobs.media_price_audit, *columns, airings=airings)
    expected = [(1, 3, 42, 1, 15, 2), (2, 1, 9, 0, 0, None), (2, 1, 10, 1, 20, 0.5)]
    assert actual == [*expected, (3, 1, 50, 1, 60, 50 / 60)]


def test_only_total_cut_has_rows_for_days_without_airings(spark, tmp_path):
    airings = [
        make_airing_row(1, ad_length=None),
        make_airing_row(2, ad_length=30, daypart="", network="A"),
    ]
    airings += [
        make_airing_row(2, ad_length=30, network="a"),
        make_airing_row(4, ad_length=15, network="A"),
    ]
    kpi = [make_kpi_row(0, 1), make_kpi_row(1, 5), make_kpi_row(2, None)]
    columns = "cut", "date", "ad_length", "indvar", "kpi_raw"
    actual = result(
        spark, tmp_path, jobs.ad_length_cut_matrix, *columns, airings=airings, kpi=kpi
    )
    assert actual == [
        ("daypart:", day(2), 30, 1, None),
        ("network:A", day(2), 30, 1, None),
        ("network:a", day(2), 30, 1, None),
        ("total", day(1), 15, 0, 5),
        ("total", day(1), 30, 0, 5),
        ("total", day(2), 15, 0, None),
        ("total", day(2), 30, 2, None),
    ]


def test_validity_period_starts_only_when_spot_state_changes(spark, tmp_path):
    def at_hour(hour):
        return dt.datetime(2024, 3, 10, hour)

    def make_version(hour, cost, **overrides):
        return make_airing_row(
            1, cost, airing_id=5, received_at=at_hour(hour), **overrides
        )

    # An unchanged redelivery, an update, and a redelivery already superseded by a correction.
    airings = [
        make_version(1, 10),
        make_version(2, 10),
        make_version(3, 20),
        make_version(5, 99),
    ]
    # The first correction arrives out of order, after the cancellation that supersedes it.
    changes = [
        (7, 30, "upsert"),
        (4, 40, "upsert"),
        (6, None, "cancel"),
        (8, 40, "upsert"),
    ]
    corrections = [
        make_version(hour, cost, change_type=change_type)
        for hour, cost, change_type in changes
    ]
    columns = "version_no", "valid_from", "valid_to", "airing_cost"
    feeds = {"airings": airings, "corrections": corrections}
    assert result(spark, tmp_path, jobs.airing_history, *columns, **feeds) == [
        (1, at_hour(1), at_hour(3), 10),
        (2, at_hour(3), at_hour(4), 20),
        (3, at_hour(4), at_hour(6), 40),
        (4, at_hour(8), None, 40),
    ]
