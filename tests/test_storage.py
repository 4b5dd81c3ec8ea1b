"""Test that stored results stay correct after failed, repeated and out-of-order writes."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import broadcast, col, lit

from mixprep.operators.arrivals import split_arrival_periods
from mixprep.plans.upkeep import backfill, refresh
from mixprep.plans.upkeep.corrections import SpotTable, merge_airing_corrections
from mixprep.plans.upkeep.history import SpotHistory, airing_history
from mixprep.plans.upkeep.refresh import MATRIX_KEYS, refresh_dense_matrix
from mixprep.plans.upkeep.vehicle_days import VehicleDayTable
from mixprep.session import get_shared_folder, new_work_folder
from mixprep.sources.keyed_table import BUCKETS_SETTING, BatchLog, KeyedTable, diff_rows
from mixprep.sources.latest_table import LatestVersionTable
from mixprep.sources.monthly_table import MonthlyTable
from mixprep.sources.published import PublishedFolder, publish_table, read_published
from mixprep.sources.tables import read_table
from mixprep.sql_text import load_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    count_scanned_rows,
    session_settings,
    stopped_before_the_manifest,
    read_table_rows,
    write_rows,
    write_tables,
)


def create_key_value_df(spark, values_by_key):
    rows = ", ".join(
        f"({key}, {'NULL' if v is None else v})" for key, v in values_by_key.items()
    )
    return spark.sql(
        f"SELECT key, int(value) AS value FROM VALUES {rows} AS t (key, value)"
    )


def assert_quarantined_once(table, data_dir):
    rows_by_id = {
        row["correction_id"]: row
        for row in read_table_rows(data_dir, "airing_corrections")
    }
    invalid = [
        row
        for row in rows_by_id.values()
        if row["change_type"] not in ("upsert", "cancel")
    ]
    assert_same_rows(rows_of(table.quarantine.read()), invalid)


def test_failed_write_keeps_previous_table_version(spark, tmp_path):
    publish_table(spark.range(3), tmp_path)
    failing_df = spark.range(0, 9, 1, 3).filter("id < 8 OR raise_error('lost') IS NULL")
    with pytest.raises(Exception, match="lost"):
        publish_table(failing_df, tmp_path)
    assert read_published(spark, tmp_path).count() == 3

    publish_table(spark.range(5), tmp_path)
    assert read_published(spark, tmp_path).count() == 5
    assert len(PublishedFolder(spark, tmp_path).superseded()) == 2


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileNotFoundError):
        read_published(spark, tmp_path)
    publish_table(spark.range(3), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_keyed_table_applies_changes_across_compactions(spark, tmp_path):
    states = [
        {1: 1, 2: 2},
        {1: None, 3: 3},
        {1: None, 2: 5},
        {2: 5},
        {2: 5},
        {1: 7, 2: 6, 3: None},
    ]
    KeyedTable(spark, tmp_path, ["key"]).replace(create_key_value_df(spark, states[0]))
    for batch_id, state in enumerate(states[1:]):
        table = KeyedTable(spark, tmp_path, ["key"], compact_after=2)
        table.merge(
            diff_rows(table.read(), create_key_value_df(spark, state), ["key"]),
            str(batch_id),
        )
        table.upsert(create_key_value_df(spark, {9: 9}), "0")
        assert sorted(table.read().collect()) == list(state.items())
    assert sorted(table.changes("0").collect()) == [
        (1, None, "updated"),
        (2, 2, "deleted"),
        (3, 3, "inserted"),
    ]


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    def get_buckets(files):
        return {Path(file).parent.name for file in files}

    with session_settings(spark, {BUCKETS_SETTING: "8"}):
        table = KeyedTable(spark, tmp_path, ["key"], compact_after=3)
        table.replace(
            spark.range(80_000).selectExpr("int(id) AS key", "hash(id) AS value")
        )
    base_files = set(tmp_path.rglob("*.parquet"))
    for batch_id in range(6):
        table.upsert(create_key_value_df(spark, {7: batch_id}), str(batch_id))

    lookup_df = table.read(spark.range(7, 8).toDF("key"))
    new_files = set(tmp_path.rglob("*.parquet")) - base_files
    assert lookup_df.collect() == [(7, 5)] and table.read().count() == 80_000
    assert len(lookup_df.inputFiles()) <= 3 and len(get_buckets(base_files)) == 8
    assert len(get_buckets([*lookup_df.inputFiles(), *new_files])) == 1
    # Compaction merged the small delta layers without rewriting the large base layer.
    assert sum(file.stat().st_size for file in new_files) < min(
        file.stat().st_size for file in base_files
    )
    expired = PublishedFolder(spark, tmp_path).superseded()
    assert expired and not any(
        path in file for path in expired for file in table.read().inputFiles()
    )


def test_batch_of_mostly_new_ids_skips_most_of_large_table(spark, tmp_path):
    spots = LatestVersionTable(spark, tmp_path, ["id"], "sent", "versions")
    first_id, num_rows = 2 * 10**12, 1_500_000
    unsorted_df = spark.range(num_rows).selectExpr(
        f"{first_id} + id * 7919 % {num_rows} AS id", "1 AS sent"
    )
    for half in (0, 1):
        spots.upsert(
            unsorted_df.filter(f"(id - {first_id}) DIV {num_rows // 2} = {half}"),
            str(half),
        )
    ids_df = spark.range(num_rows, num_rows + 500).union(
        spark.range(100_000, num_rows, 900_000)
    )
    batch_df = ids_df.selectExpr(f"{first_id} + id AS id", "int(2 + id % 1) AS sent")

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for folder, keys in [("table", ["id"]), ("versions", ["id", "sent"])]:
            table = KeyedTable(spark, tmp_path / folder, keys, bucket_by=keys)
            new_df, mixed_df = (
                table.read(broadcast(df[keys]))
                for df in (batch_df.limit(500), batch_df)
            )
            # An existing ID reads one Parquet page per bucket per scan; a new ID reads no rows.
            assert (
                count_scanned_rows(new_df)
                == 0
                < count_scanned_rows(mixed_df)
                <= 9 * 20_000
            )
    spots.upsert(batch_df, "today")
    counts_df = spots.read().groupBy("sent", "versions").count()
    assert sorted(counts_df.collect()) == [(1, 1, 1_499_998), (2, 1, 500), (2, 2, 2)]


def test_lookup_finds_keys_across_bigint_range(spark, tmp_path):
    keys = [
        -(2**63),
        2**63 - 1,
        0,
        *(sign * 3**power for sign in (1, -1) for power in range(40)),
    ]
    table = KeyedTable(spark, tmp_path, ["key"])
    table.replace(spark.createDataFrame(zip(keys), "key bigint"))
    for lookup_keys in (keys, keys[::3], []):
        lookup_df = table.read(spark.createDataFrame(zip(lookup_keys), "key bigint"))
        assert sorted(key for (key,) in lookup_df.collect()) == sorted(lookup_keys)


def test_batch_log_compaction_limits_files_read(spark, tmp_path):
    log = BatchLog(spark, tmp_path, compact_after=4)
    for batch_id in range(12):
        log.append(spark.range(0, batch_id % 3, 1, 1), str(batch_id))
    assert sorted(log.read().collect()) == [(0,)] * 8 + [(1,)] * 4
    assert len({Path(file).parent for file in log.read().inputFiles()}) <= 4


def test_tombstone_survives_partial_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], compact_after=3)
    table.replace(spark.range(30_000).selectExpr("int(id) AS key", "hash(id) AS value"))
    table.merge(
        create_key_value_df(spark, {7: 0}).withColumn("change_type", lit("deleted")),
        "gone",
    )
    for batch_id in range(3):
        table.upsert(
            create_key_value_df(spark, dict.fromkeys(range(8, 30), batch_id)),
            str(batch_id),
        )
    assert list(tmp_path.glob("*-compacted")) and table.read().count() == 29_999


def test_batch_log_ignores_complete_but_unpublished_write(spark, tmp_path, monkeypatch):
    log = BatchLog(spark, tmp_path)
    log.append(spark.range(1), "first")
    with stopped_before_the_manifest(monkeypatch):
        log.append(spark.range(1, 2), "second")
    assert log.read().collect() == [(0,)]
    for batch_id, start in [("second", 1), ("third", 2), ("first", 8), ("second", 9)]:
        log.append(spark.range(start, start + 1), batch_id)
    assert sorted(log.read().collect()) == [(0,), (1,), (2,)]
    assert len(PublishedFolder(spark, tmp_path).superseded()) == 1


def test_merge_handles_out_of_order_and_duplicate_corrections(
    spark, awkward_dir, tmp_path
):
    corrections = read_table(spark, awkward_dir, "airing_corrections")
    periods = split_arrival_periods([corrections], 3)
    for period in [*reversed(periods), periods[0]]:
        table = SpotTable(spark, tmp_path)
        table.log(read_table(spark, awkward_dir, "airings"), "all")
        table.merge(corrections.filter(period.holds), period.name)
    table.merge(corrections, "everything-again")
    assert_matches_sql(table.read(), awkward_dir, load_sql("corrected_spots"))
    assert_quarantined_once(table, awkward_dir)


def test_second_merge_ingests_new_spots_and_corrections(
    spark, awkward_dir, early_dir, tmp_path
):
    for data_dir, num_batches in [(early_dir, 1), (awkward_dir, 2)]:
        spots = merge_airing_corrections(spark, data_dir, tmp_path, num_batches)
        assert_matches_sql(spots, data_dir, load_sql("corrected_spots"))
    assert_quarantined_once(SpotTable(spark, tmp_path), awkward_dir)


def test_interrupted_history_resumes_and_ingests_late_rows(
    spark, awkward_dir, early_dir, tmp_path, monkeypatch
):
    with stopped_before_the_manifest(monkeypatch, skip=1):
        airing_history(spark, early_dir, tmp_path, batches=1)
    airing_history(spark, awkward_dir, tmp_path, batches=1)
    paths_before = sorted(tmp_path.rglob("*"))
    rerun_df = airing_history(spark, awkward_dir, tmp_path, batches=1)
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert_matches_sql(rerun_df, awkward_dir, load_sql("airing_history"))
    current_sql = f"SELECT * EXCLUDE origin FROM ({load_sql('corrected_spots')})"
    assert_matches_sql(
        SpotHistory(spark, tmp_path).as_of(dt.datetime.max), awkward_dir, current_sql
    )


def test_second_refresh_ingests_new_rows(spark, awkward_dir, early_dir, tmp_path):
    for data_dir in (early_dir, awkward_dir):
        current_df = refresh_dense_matrix(spark, data_dir, tmp_path).filter(
            "change_type != 'deleted'"
        )
        assert_matches_sql(
            current_df.drop("change_type"), data_dir, load_sql("dense_matrix")
        )


def test_refresh_aggregates_only_new_rows_and_rebuilds_only_affected_advertisers(
    spark, tmp_path_factory, monkeypatch
):
    output = tmp_path_factory.mktemp("matrix")
    aggregated_counts = []
    rebuilt_ids = []
    aggregate = refresh.folded_days
    assemble = refresh.assemble_matrix

    def aggregate_spy(feeds, *args):
        aggregated_counts.append(feeds.airings.count())
        return aggregate(feeds, *args)

    def assemble_spy(days, settings):
        rebuilt_ids.append({row.advertiser_id for row in days.collect()})
        return assemble(days, settings)

    def run_refresh(*arrivals):
        defaults = {
            "airing_date": dt.date(2024, 1, 1),
            "kpi_date": dt.date(2024, 1, 1),
            "sales": 1,
        }
        rows = [
            {
                "airing_id": i,
                "kpi_row_id": i,
                "local_cover_up": 1,
                "airing_cost": 2**i,
                **defaults,
            }
            | {"advertiser_id": advertiser, "received_at": dt.datetime(2024, month, 1)}
            for i, (advertiser, month) in enumerate(arrivals)
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("feeds"), airings=rows, kpi=rows
        )
        report = refresh_dense_matrix(spark, data_dir, output)
        return sorted(
            report.select(
                "advertiser_id", "change_type", "local_cover_up_raw"
            ).collect()
        )

    monkeypatch.setattr(refresh, "folded_days", aggregate_spy)
    monkeypatch.setattr(refresh, "assemble_matrix", assemble_spy)
    in_order = [(1, 2), (2, 2), (3, 2), (2, 8)]
    # Fail after the later rows are aggregated, but before their advertiser's matrix is committed.
    with stopped_before_the_manifest(monkeypatch, skip=3):
        run_refresh(*in_order)
    assert run_refresh(*in_order) == [
        (1, "unchanged", 1),
        (2, "updated", 10),
        (3, "unchanged", 4),
    ]
    assert (aggregated_counts, rebuilt_ids) == ([3, 1], [{1, 2, 3}, {2}, {2}])

    backdated = run_refresh(*in_order, (3, 1))
    assert backdated == [(1, "unchanged", 1), (2, "unchanged", 10), (3, "updated", 20)]
    assert (aggregated_counts[2:], rebuilt_ids[3:]) == ([0, 5], [{3}])
    assert run_refresh(*in_order[:2]) == [
        (1, "unchanged", 1),
        (2, "updated", 2),
        (3, "deleted", 20),
    ]


def test_refresh_reads_only_new_files(spark, tmp_path, monkeypatch):
    scanned_counts = []
    aggregate = refresh.folded_days
    day = dt.date(2024, 1, 1)

    def aggregate_spy(feeds, *args):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            scanned_counts.append(count_scanned_rows(aggregate(feeds, *args)))
        return aggregate(feeds, *args)

    monkeypatch.setattr(refresh, "folded_days", aggregate_spy)
    row = {
        "advertiser_id": 1,
        "airing_id": 1,
        "kpi_row_id": 1,
        "airing_date": day,
        "kpi_date": day,
    }
    for month, count in [(8, 1_000), (9, 5)]:
        row |= {
            "airing_cost": 1,
            "local_cover_up": 1,
            "received_at": dt.datetime(2024, month, 1),
        }
        for name in ("airings", "kpi", "vehicles"):
            write_rows(
                tmp_path / f"{name}.parquet" / f"{month}.parquet", name, [row] * count
            )
        report = refresh_dense_matrix(spark, str(tmp_path), tmp_path / "out")
    assert report.select("change_type", "local_cover_up_raw").collect() == [
        ("updated", 1_005)
    ]
    assert scanned_counts[2:] == [15]


def test_backfill_fills_gap_between_completed_months(spark, tmp_path_factory):
    output = tmp_path_factory.mktemp("months")
    spot = {
        "advertiser_id": 1,
        "local_cover_up": 1,
        "received_at": dt.datetime(2024, 6, 1),
    }
    for months in ([1, 3], [1, 2, 3, 4]):
        airings = [
            {**spot, "airing_id": n, "airing_date": dt.date(2024, n, 9)} for n in months
        ]
        data_dir = write_tables(tmp_path_factory.mktemp("log"), airings=airings)
        totals = rows_of(backfill.backfill_category_totals(spark, data_dir, output))
        assert sorted(row["month_start"].month for row in totals) == months


def test_vehicle_reports_are_deduplicated_across_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    reports = read_table(spark, awkward_dir, "vehicles")
    VehicleDayTable(spark, tmp_path).upsert(
        reports.filter("vehicle_row_id > 500"), "late"
    )
    VehicleDayTable(spark, tmp_path).upsert(
        reports.filter("vehicle_row_id < 900"), "early"
    )
    assert_matches_sql(
        VehicleDayTable(spark, tmp_path).read(), awkward_dir, load_sql("vehicle_days")
    )


def test_upsert_recovers_from_failure_between_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    reports = read_table(spark, awkward_dir, "vehicles")
    with stopped_before_the_manifest(monkeypatch, skip=1):
        VehicleDayTable(spark, tmp_path).upsert(
            reports.filter("vehicle_row_id > 500"), "stopped"
        )
    VehicleDayTable(spark, tmp_path).upsert(reports, "cut-differently")
    assert_matches_sql(
        VehicleDayTable(spark, tmp_path).read(), awkward_dir, load_sql("vehicle_days")
    )


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    refresh_dense_matrix(spark, awkward_dir, tmp_path)
    paths_before = sorted(tmp_path.rglob("*"))
    report = refresh_dense_matrix(spark, awkward_dir, tmp_path)
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert_matches_sql(report, awkward_dir, load_sql("matrix_changes"))
    assert report.select("change_type").distinct().count() == 4
    stored_df = KeyedTable(spark, tmp_path, MATRIX_KEYS).read()
    assert_matches_sql(stored_df, awkward_dir, load_sql("dense_matrix"))


def test_backfill_resumes_and_can_overwrite_single_month(spark, awkward_dir, tmp_path):
    airings = read_table(spark, awkward_dir, "airings")
    table = MonthlyTable(spark, tmp_path, backfill.SCHEMA)
    months = backfill.list_airing_months(airings)
    assert backfill.run_backfill_step(airings, table, months, 3) == months[:3]

    totals = backfill.backfill_category_totals(spark, awkward_dir, tmp_path)
    assert_matches_sql(totals, awkward_dir, load_sql("monthly_category_totals"))
    assert table.finished_months() == set(months)
    written_ranges = [
        path.name.partition("-")[2] for path in sorted(tmp_path.glob("0*"))
    ]
    assert written_ranges == [f"{months[0]}..{months[2]}", f"{months[3]}..{months[-1]}"]

    may = dt.date(2024, 5, 1)
    is_retained = (col("month_start") != may) | (col("advertiser_id") == 1)
    expected = rows_of(table.read().filter(is_retained))
    backfill.write_months(airings.filter("advertiser_id = 1"), table, [may])
    assert_same_rows(rows_of(table.read()), expected)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_work_folder(spark, "job") != new_work_folder(spark, "job")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
