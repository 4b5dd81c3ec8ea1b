"""Test that jobs avoid unnecessary scans and shuffles and stay correct on edge-case data."""

import datetime as dt
from decimal import Decimal
from hashlib import sha256
from itertools import product

import pandas as pd
import pytest

from mixprep import jobs
from mixprep.operators.joins import ROWS_PER_SALT_SETTING
from mixprep.sql_text import load_sql
from tests.support import (
    assert_matches_sql,
    read_index,
    rows_of,
    session_settings,
    stage_metrics,
    write_tables,
)

ADVERTISERS = range(6)
DAYS = range(20)
NETWORKS = [f"network {n}" for n in range(30)]


def day(offset):
    return dt.date(2024, 1, 1) + dt.timedelta(offset)


def add_ingestion_metadata(rows, id_column):
    """Add a sequential ID and a received_at timestamp to each row, keeping existing values."""
    received_at = dt.datetime(2024, 3, 1)
    return [
        {id_column: n, "received_at": received_at, **row} for n, row in enumerate(rows)
    ]


def spot(advertiser, offset, network, **overrides):
    keys = {"advertiser_id": advertiser, "airing_date": day(offset), "network": network}
    return {
        **keys,
        "daypart": "prime",
        "ad_length": 30,
        "impressions": 7 + offset,
        **overrides,
    }


def sales(advertisers, days):
    kpi_rows = (
        {"advertiser_id": advertiser, "kpi_date": day(offset), "sales": Decimal(offset)}
        for advertiser, offset in product(advertisers, days)
    )
    return add_ingestion_metadata(kpi_rows, "kpi_row_id")


@pytest.fixture(scope="module")
def spots():
    """Return one spot per advertiser, day and network, so aggregation keeps the row count."""
    return add_ingestion_metadata(
        (spot(*combo) for combo in product(ADVERTISERS, DAYS, NETWORKS)), "airing_id"
    )


def test_share_of_voice_shuffles_impressions_once(spark, tmp_path, spots):
    data_dir = write_tables(tmp_path, airings=spots, kpi=sales(ADVERTISERS, DAYS))
    with stage_metrics(spark) as stages:
        assert_matches_sql(
            jobs.share_of_voice(spark, data_dir), data_dir, load_sql("share_of_voice")
        )
    # Detecting duplicate spots takes one extra shuffle of the airing IDs.
    assert sum(stage.shuffled >= len(spots) for stage in stages) == 2


def test_share_of_voice_preaggregates_skewed_advertiser(spark, tmp_path, spots):
    skewed_spots = [spot(0, n % 2, NETWORKS[0]) for n in range(5_000)]
    airings = add_ingestion_metadata([*spots, *skewed_spots], "airing_id")
    data_dir = write_tables(tmp_path, airings=airings, kpi=sales(ADVERTISERS, DAYS))
    with session_settings(spark, {ROWS_PER_SALT_SETTING: "1000"}), stage_metrics(
        spark
    ) as stages:
        assert_matches_sql(
            jobs.share_of_voice(spark, data_dir), data_dir, load_sql("share_of_voice")
        )
    assert sum(stage.shuffled >= len(skewed_spots) for stage in stages) == 1


@pytest.mark.parametrize("rows_per_salt", ["1", "1000"])
def test_share_of_voice_handles_null_keys_duplicates_and_date_gaps(
    spark, tmp_path, rows_per_salt
):
    airings = [
        spot(1, 0, None),
        spot(1, 1, "", impressions=6),
        spot(1, 9, "A", impressions=2),
    ]
    airings += [spot(None, 1, "", impressions=2), spot(None, 2, "", impressions=50)]
    airings += [spot(2, 3, "A", impressions=4), spot(3, 0, "A", impressions=0)]
    airings = add_ingestion_metadata(
        [*airings, spot(1, 1, "A", airing_date=None)], "airing_id"
    )
    data_dir = write_tables(
        tmp_path, airings=airings * 2, kpi=sales([1, 3, None], [0, 1, 3])
    )
    with session_settings(spark, {ROWS_PER_SALT_SETTING: rows_per_salt}):
        actual = sorted(
            tuple(row.values()) for row in rows_of(jobs.share_of_voice(spark, data_dir))
        )
    assert actual == [
        (1, day(0), 0, 0, None),
        (1, day(1), 4.5, 1.5, 0.75),
        (1, day(3), 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("codes", "rows_per_salt"), [(1, "1"), (1, "1000"), (100, "1000")]
)
def test_share_of_voice_handles_edge_case_names_and_int64_overflow(
    spark, tmp_path, monkeypatch, codes, rows_per_salt
):
    monkeypatch.setattr("mixprep.operators.codebook.MAX_CODES", codes)
    names = ["", "000", "=000", "A", "a ", "é" * 200]
    airings = [spot(key, key % 3, name) for key in ADVERTISERS for name in names[key:]]
    airings += [spot(key, 1, "A", impressions=2**62) for key in range(10, 15)]
    kpi = sales(ADVERTISERS, range(4))
    data_dir = write_tables(
        tmp_path, airings=add_ingestion_metadata(airings, "airing_id"), kpi=kpi
    )
    with session_settings(spark, {ROWS_PER_SALT_SETTING: rows_per_salt}):
        assert_matches_sql(
            jobs.share_of_voice(spark, data_dir), data_dir, load_sql("share_of_voice")
        )


@pytest.mark.parametrize("name", ["ad_length_cut_matrix", "share_of_voice"])
def test_shuffle_size_is_independent_of_network_name_length(spark, tmp_path, name):
    def measure_shuffle_bytes(name_length):
        networks = [
            sha256(str(n).encode()).hexdigest()[:name_length] for n in range(400)
        ]
        combos = product(ADVERTISERS, DAYS, networks)
        airings = add_ingestion_metadata(
            (spot(*combo) for combo in combos), "airing_id"
        )
        data_dir = write_tables(
            tmp_path / str(name_length), airings=airings, kpi=sales(ADVERTISERS, DAYS)
        )
        with stage_metrics(spark) as stages:
            getattr(jobs, name)(spark, data_dir).toArrow()
        return sum(
            stage.shuffled_bytes for stage in stages if stage.shuffled >= len(airings)
        )

    assert measure_shuffle_bytes(64) < 1.1 * measure_shuffle_bytes(8)


def test_total_cut_does_not_shuffle_zero_filled_rows(spark, tmp_path):
    combos = product(ADVERTISERS, range(15))
    airings = add_ingestion_metadata(
        (spot(key, 0, "A", ad_length=length) for key, length in combos), "airing_id"
    )
    data_dir = write_tables(tmp_path, airings=airings, kpi=sales(ADVERTISERS, DAYS))
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast), stage_metrics(spark) as stages:
        matrix_df = jobs.ad_length_cut_matrix(spark, data_dir)
        assert_matches_sql(matrix_df, data_dir, load_sql("ad_length_cut_matrix"))
    assert sum(stage.shuffled for stage in stages) < len(airings) * len(DAYS)


@pytest.mark.parametrize(("codes", "rows_per_salt"), [(1, "1"), (100, "100000")])
def test_cut_matrix_handles_null_keys_duplicates_and_edge_case_names(
    spark, tmp_path, monkeypatch, codes, rows_per_salt
):
    monkeypatch.setattr("mixprep.operators.codebook.MAX_CODES", codes)
    monkeypatch.setattr("mixprep.plans.matrices.breakdowns._ROWS_PER_FILE", 20)
    names = [None, "", "total", "000", "=000", "A", "a ", "é" * 200]
    combos = product([1, 2, 3, None], names, [None, -1, 0, 30])
    airings = [
        spot(key, 1, name, daypart=name, ad_length=length)
        for key, name, length in combos
    ]
    airings += [
        spot(1, 0, "A", ad_length=None),
        spot(2, 0, "A", airing_date=None),
        spot(2, 9, "B"),
    ]
    kpi = sales([1, 2, 4, None], [0, 1, 1, 2, 3, 5])
    output_dir = tmp_path / "cuts"
    data_dir = write_tables(
        tmp_path, airings=add_ingestion_metadata(airings, "airing_id") * 2, kpi=kpi
    )
    with session_settings(spark, {ROWS_PER_SALT_SETTING: rows_per_salt}):
        matrix_df = jobs.ad_length_cut_matrix(spark, data_dir, output_dir)
    assert_matches_sql(matrix_df, data_dir, load_sql("ad_length_cut_matrix"))

    csv_dfs = [
        pd.read_csv(output_dir / file) for file in read_index(output_dir)["file"]
    ]
    header = ["cut", "advertiser_id", "date", "ad_length", "indvar", "kpi_raw"]
    assert all(list(df) == header and df["cut"].nunique() == 1 for df in csv_dfs)
    written_counts = pd.concat(csv_dfs)["cut"].value_counts()
    assert dict(written_counts) == dict(matrix_df.groupBy("cut").count().collect())
