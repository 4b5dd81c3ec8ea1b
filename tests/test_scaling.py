"""Test skew handling, correctness of the large-data code paths, and query plan efficiency."""

import datetime as dt
import random
import re
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    lit,
    repeat,
    spark_partition_id,
)

from mixprep import jobs
from mixprep.operators.daily import latest_spots
from mixprep.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_SALT_SETTING,
    skew_aware_join,
    fits_broadcast,
    salted_join,
)
from mixprep.operators.running import with_prior_max, with_prior_sum
from mixprep.plans.features.adstock import with_adstock
from mixprep.plans.matrices.from_feeds import build_feed_matrix
from mixprep.plans.upkeep.refresh import folded_days
from mixprep.sources.keyed_table import KeyedTable
from mixprep.sources.plain_files import FileStore
from mixprep.sources.tables import read_feeds
from mixprep.streaming.billing import match_estimates_to_bills
from tests.support import assert_same_rows, rows_of, session_settings

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    ROWS_PER_SALT_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def lopsided(spark):
    """Return skewed join inputs: key 0 has a third of the left rows; some keys are null or unmatched."""
    left_df = spark.range(9_000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 500), 7) AS key"
    )
    return left_df, spark.range(800).selectExpr("id % 400 AS key", "id AS partner")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    left_df, right_df = lopsided
    with session_settings(spark, {ROWS_PER_SALT_SETTING: "10"}):
        salted_df = salted_join(left_df, right_df, ["key"], "id", how)
    assert_same_rows(rows_of(salted_df), rows_of(left_df.join(right_df, "key", how)))


def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided):
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "24"}
    ):
        joined_df = salted_join(*lopsided, ["key"], "id")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_skew_aware_join_splits_key_skewed_relative_to_table_size(spark, lopsided):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "60"}):
        joined_df = skew_aware_join(*lopsided, ["key"], "id")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


@pytest.mark.parametrize(("estimates", "bills"), [(1, 3_000), (3_000, 1), (60, 60)])
def test_billing_join_spreads_skewed_spot_across_partitions(spark, estimates, bills):
    def make_events(count, day, timestamp_col, *columns):
        timestamp_expr = (
            f"TIMESTAMP_NTZ '{day}' + make_dt_interval(0, 0, 0, id) AS {timestamp_col}"
        )
        return spark.range(count).selectExpr(
            f"id div {count} AS airing_id", timestamp_expr, *columns
        )

    estimates_df = make_events(
        estimates, "2024-01-01", "logged_at", "1 advertiser_id", "5 estimated_value"
    )
    bills_df = make_events(
        bills, "2024-01-09", "billed_at", "id correction_id", "7 billed_cost"
    )
    settings = {ROWS_PER_SALT_SETTING: "5", "spark.sql.shuffle.partitions": "24"}
    with session_settings(spark, NO_BROADCAST_CONF | settings):
        matched_df = match_estimates_to_bills(estimates_df, bills_df, ["airing_id"])
        partition_sizes = [
            size
            for _, size in matched_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        max(partition_sizes) < sum(partition_sizes) / 8
        and sum(partition_sizes) == estimates * bills
    )


def test_fits_broadcast_uses_size_in_bytes(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(1).select(repeat(lit("x"), 10_000)))


@pytest.mark.parametrize(
    "name",
    [
        "ad_length_matrix",
        "configured_run_matrices",
        "dense_matrix_from_csv",
        "merge_airing_corrections",
        "refresh_dense_matrix",
        "run_input_drift",
        "share_of_voice",
        "stream_billed_estimates",
        "stream_late_airings",
        "upsert_vehicle_days",
    ],
)
def test_jobs_return_same_rows_with_salting_and_no_broadcast(spark, awkward_dir, name):
    job = getattr(jobs, name)
    with session_settings(spark, NO_BROADCAST_CONF):
        no_broadcast_rows = rows_of(job(spark, awkward_dir))
    assert_same_rows(no_broadcast_rows, rows_of(job(spark, awkward_dir)))


def test_running_aggregates_carry_across_hour_boundaries(spark):
    rng = random.Random(3)
    start = dt.datetime(1969, 12, 31, 20)
    times = [
        start + dt.timedelta(seconds=n) for n in sorted(rng.sample(range(30_000), 200))
    ]
    values = [rng.randrange(-50, 50 + n) for n in range(len(times))]
    rows = [(key, time, value) for key in (1, 2) for time, value in zip(times, values)]
    events_df = spark.createDataFrame(rows, "key int, at timestamp_ntz, value bigint")

    def collect_prior_values(df):
        return [row["earlier_value"] for row in rows_of(df.orderBy("key", "at"))]

    prior_max_df = with_prior_max(events_df, ["key"], "at", ["value"])
    assert (
        collect_prior_values(prior_max_df) == [None, *accumulate(values[:-1], max)] * 2
    )
    prior_sum_df = with_prior_sum(
        events_df, ["key"], "at", ["value"], col("value") > 150
    )
    totals = zip(accumulate(values, initial=0), values)
    assert (
        collect_prior_values(prior_sum_df)
        == [total for total, value in totals if value > 150] * 2
    )


@pytest.mark.parametrize("decay", [0, 0.01, 0.5, 0.97])
def test_blockwise_adstock_matches_recursive_definition(spark, decay):
    rng = random.Random(4)
    days_with_rows = rng.sample(range(-9_000, 9_000), 4_000)
    costs = {day: rng.choice([0.0, 0.01, 1e15]) for day in days_with_rows}
    adstock, expected = 0.0, []
    for day in range(-9_000, 9_000):
        adstock = costs.get(day, 0.0) + decay * adstock
        if day in costs:
            expected.append({"day": day, "cost": adstock})
    costs_df = spark.createDataFrame(list(costs.items()), "day int, cost double")
    dated_df = costs_df.withColumn("date", date_from_unix_date("day"))
    assert_same_rows(
        rows_of(with_adstock(dated_df, ["cost"], decay, by=()).drop("date")), expected
    )


def test_feed_matrix_scans_each_input_once_without_joins(spark, sample_dir, capsys):
    plan = capture_plan(build_feed_matrix(read_feeds(spark, sample_dir)), capsys)
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(read_schemas) == 3
    assert not re.search(
        "program_title|impressions|received_at|leads", "".join(read_schemas)
    )
    assert "PushedFilters: [IsNotNull(airing_date)]" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 4
    assert not re.search("Join|Python|SinglePartition|SortAggregate", plan)


def test_refresh_aggregates_feeds_in_one_pass_and_one_shuffle(
    spark, sample_dir, capsys
):
    plan = capture_plan(folded_days(read_feeds(spark, sample_dir)), capsys)
    nodes = re.findall(r"\(\d+\) (Scan|HashAggregate|Exchange|Sort|\w*Join)", plan)
    assert nodes == ["Scan"] * 3 + ["HashAggregate", "Exchange", "HashAggregate"]


def test_keyed_table_read_filters_before_shuffle(spark, tmp_path, capsys):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.replace(spark.range(100).selectExpr("id", "0 AS version"))
    table.upsert(spark.range(50).selectExpr("id", "1 AS version"), "first")
    with session_settings(spark, NO_BROADCAST_CONF):
        filtered_df = table.read(broadcast(spark.range(49, 51)))
        filtered_df.explain()
        nodes = re.findall(r"Exchange hash|HashJoin|FileScan", capsys.readouterr().out)
        assert sorted(filtered_df.collect()) == [(49, 1), (50, 0)]
    assert {parent for parent, node in pairwise(nodes) if node == "FileScan"} == {
        "HashJoin"
    }


def test_only_duplicate_spots_are_sorted_and_shuffled(spark, sample_dir, capsys):
    latest_spots(read_feeds(spark, sample_dir).airings).explain()
    nodes = re.findall(r"Exchange hash|Left\w+|FileScan", capsys.readouterr().out)
    assert nodes == ["LeftAnti", "FileScan", "Exchange hash", "LeftSemi", "FileScan"]


def test_matrix_export_adds_no_extra_shuffle(spark, awkward_dir, capsys, monkeypatch):
    original_write = FileStore.write

    def explain_and_write(store, texts):
        texts.explain()
        return original_write(store, texts)

    monkeypatch.setattr(FileStore, "write", explain_and_write)
    jobs.export_matrix_files(spark, awkward_dir)
    assert capsys.readouterr().out.count("Exchange") == 4


def test_competitor_impressions_are_preaggregated_before_shuffle(
    spark, awkward_dir, capsys
):
    jobs.share_of_voice(spark, awkward_dir).explain()
    nodes = re.findall(r"Exchange|partial_sum|Generate inline", capsys.readouterr().out)
    assert nodes[nodes.index("Generate inline") - 1] == "partial_sum"


def test_top_networks_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    assert "row_number(), 6, Partial" in capture_plan(
        jobs.top_network_cuts(spark, sample_dir), capsys
    )


def test_cut_counts_are_not_shuffled_after_explode(
    spark, awkward_dir, capsys, monkeypatch
):
    def explain_cut_plan(df):
        if "cut" in df.columns:
            df.explain()
        return df

    monkeypatch.setattr(
        "mixprep.plans.matrices.breakdowns.materialize", explain_cut_plan
    )
    jobs.ad_length_cut_matrix(spark, awkward_dir)
    assert re.findall("Exchange|Generate", capsys.readouterr().out)[0] == "Generate"


def test_spend_rollup_does_not_group_by_date(spark, awkward_dir, capsys):
    plan = capture_plan(jobs.placement_spend_rollup(spark, awkward_dir), capsys)
    grouping_keys = re.findall(r"Keys \[\d+\]: (.*)", plan)
    assert grouping_keys and not re.search(r"\bdate#", "".join(grouping_keys))
