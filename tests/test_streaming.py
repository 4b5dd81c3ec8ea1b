"""Test that streaming results are unaffected by crashes and micro-batch boundaries."""

import datetime as dt
from decimal import Decimal

import pytest

from mixprep.operators.joins import BROADCAST_LIMIT_SETTING
from mixprep.plans.upkeep.refresh import rebuild_advertisers
from mixprep.sources.keyed_table import BatchLog
from mixprep.sources.published import PublishedFolder
from mixprep.sql_text import load_sql
from mixprep.streaming.billing import keep_billed_estimates
from mixprep.streaming.late_airings import keep_late_airings
from mixprep.streaming.live_matrix import keep_dense_matrix
from mixprep.streaming.runtime import read_input_stream
from mixprep.streaming.totals import keep_category_totals, keep_trailing_spend
from mixprep.streaming.upload_totals import keep_upload_totals
from mixprep.streaming.versions import keep_current_kpi, keep_latest_airings
from tests import small_campaign
from tests.support import (
    assert_matches_sql,
    rows_of,
    session_settings,
    stage_metrics,
    read_table_rows,
    write_rows,
)


class StreamHarness:
    """Writes files to the input folders and recreates the job on each run to simulate a restart."""

    def __init__(self, spark, folder, keep, *tables):
        self.spark = spark
        self.folder = folder
        self.keep = keep
        self.tables = tables
        self.files = 0

    def land(self, table, rows):
        self.files += 1
        write_rows(self.folder / table / f"{self.files}.parquet", table, rows)

    def job(self):
        streams = (
            read_input_stream(self.spark, str(self.folder / name), name)
            for name in self.tables
        )
        return self.keep(*streams, str(self.folder / "job"))

    def run_and_lose_the_commit(self):
        """Process a batch, then delete its checkpoint commit to simulate a crash before commit."""
        self.job().catch_up()
        commits_dir = self.folder / "job" / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def run_and_die_before_writing(self, table, monkeypatch):
        """Process a batch, but fail between its writes, just before `table` is published."""
        original_publish = PublishedFolder.publish_rows

        def failing_publish(folder, *args, **kwargs):
            if folder.path.endswith(table):
                raise OSError("disk gone")
            return original_publish(folder, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="disk gone"
        ):
            patch.setattr(PublishedFolder, "publish_rows", failing_publish)
            self.job().catch_up()

    def finish(self):
        self.job().catch_up()
        return self.job().result()


def split_at_arrival_tie(data_dir, table):
    """Sort a table by arrival time and split it between two rows with the same `received_at`."""
    rows = sorted(read_table_rows(data_dir, table), key=lambda row: row["received_at"])
    indices = range(len(rows) // 2, len(rows))
    split_index = next(
        i for i in indices if rows[i - 1]["received_at"] == rows[i]["received_at"]
    )
    return rows[:split_index], rows[split_index:]


@pytest.mark.parametrize(
    ("keep", "tables", "statement", "order"),
    [
        (keep_category_totals, ["airings"], "daily_category_costs", (1, 0)),
        (keep_trailing_spend, ["airings"], "trailing_spend", (1, 0)),
        (keep_latest_airings, ["airings"], "spot_deliveries", (1, 0)),
        (keep_current_kpi, ["kpi"], "kpi_revisions", (1, 0)),
        (keep_dense_matrix, ["airings", "kpi", "vehicles"], "dense_matrix", (1, 0)),
        (keep_late_airings, ["airings"], "reopened_days", (0, 1)),
        (
            keep_billed_estimates,
            ["airings", "airing_corrections"],
            "billed_estimates",
            (0, 1),
        ),
        (
            keep_billed_estimates,
            ["airings", "airing_corrections"],
            "billed_estimates",
            (1, 0),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_batch_replay_is_idempotent(
    spark, awkward_dir, tmp_path, keep, tables, statement, order
):
    harness = StreamHarness(spark, tmp_path, keep, *tables)
    for half in order:
        for table in tables:
            harness.land(table, split_at_arrival_tie(awkward_dir, table)[half])
        harness.run_and_lose_the_commit()
    assert_matches_sql(harness.finish(), awkward_dir, load_sql(statement))


def test_matrix_recovers_from_stored_daily_aggregates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    harness = StreamHarness(
        spark, tmp_path, keep_dense_matrix, "airings", "kpi", "vehicles"
    )
    for table in harness.tables:
        harness.land(table, read_table_rows(awkward_dir, table))
    harness.run_and_die_before_writing("matrix", monkeypatch)
    assert_matches_sql(harness.finish(), awkward_dir, load_sql("dense_matrix"))


def ingest_daily_rows(harness, **feeds):
    """Ingest each feed's (advertiser, day of May, amount) tuples and return the matrix."""
    columns_by_table = {
        "airings": ("airing_id", "advertiser_id", "airing_date", "airing_cost"),
        "kpi": ("kpi_row_id", "advertiser_id", "kpi_date", "sales"),
        "vehicles": ("vehicle_row_id", "advertiser_id", "vehicle_date", "vod_spend"),
    }
    for table, columns in columns_by_table.items():
        rows = [
            (harness.files, advertiser, day and dt.date(2024, 5, day), amount)
            for advertiser, day, amount in feeds.get(table, [])
        ]
        harness.land(
            table, [dict(zip(columns, row), program_analysis=1) for row in rows]
        )
    return harness.finish()


def test_batch_reads_and_shuffles_stored_rows_once(spark, tmp_path, monkeypatch):
    io_counts = []

    def rebuild_spy(*args):
        with stage_metrics(spark) as stages:
            rebuild_advertisers(*args)
        io_counts.append(
            (
                sum(stage.read for stage in stages),
                sum(stage.shuffled for stage in stages),
            )
        )

    monkeypatch.setattr(
        "mixprep.streaming.live_matrix.rebuild_advertisers", rebuild_spy
    )
    harness = StreamHarness(
        spark, tmp_path, keep_dense_matrix, "airings", "kpi", "vehicles"
    )
    for first_day in (1, 11, 21):
        rows = [
            (advertiser, first_day + n, 5) for advertiser in range(4) for n in range(10)
        ]
        ingest_daily_rows(harness, airings=rows, kpi=rows)
    daily_rows = 120
    old_rows = 80
    new_rows = 40
    bucket_lists = 1
    assert io_counts[-1] == (
        daily_rows + old_rows,
        daily_rows + old_rows + new_rows + bucket_lists,
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000"])
def test_matrix_handles_null_keys_duplicates_and_deletes(
    spark, tmp_path, broadcast_bytes
):
    harness = StreamHarness(
        spark, tmp_path, keep_dense_matrix, "airings", "kpi", "vehicles"
    )

    def run_batch(**feeds):
        columns = "day(date)", "day_num_increment", "program_raw", "vod_raw", "kpi_raw"
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
            return sorted(
                ingest_daily_rows(harness, **feeds).selectExpr(*columns).collect()
            )

    airings = [(1, 2, 3), (1, 2, 3), (1, None, 9), (None, 1, 9)]
    kpi = [(1, 1, 7), (1, 2, 8), (None, 1, 9)]
    expected_with_lead_in = [(1, 0, 0, 4, 7), (2, 1, 6, 0, 8)]
    assert (
        run_batch(airings=airings, kpi=kpi, vehicles=[(1, 1, 4)])
        == expected_with_lead_in
    )
    assert run_batch(kpi=[(1, 2, None)], vehicles=[(1, 2, -4)]) == [(2, 1, 6, None, 0)]
    assert run_batch(kpi=[(1, None, 9)]) == [(2, 1, 6, None, 0)]
    assert run_batch(kpi=[(1, 2, 8)], vehicles=[(1, 2, None)]) == expected_with_lead_in
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition", None) is None


def test_delivery_split_across_batches_uses_same_watermark(
    spark, tmp_path, monkeypatch
):
    def make_airing(airing_id, day, hour):
        return {
            "airing_id": airing_id,
            "advertiser_id": 1,
            "airing_date": dt.date(2024, 5, day),
            "airing_cost": Decimal(5),
            "received_at": dt.datetime(2024, 6, 1, hour),
        }

    harness = StreamHarness(spark, tmp_path, keep_late_airings, "airings")
    harness.land("airings", [make_airing(1, 12, hour=1), make_airing(2, 30, hour=2)])
    harness.finish()
    harness.land(
        "airings",
        [
            make_airing(3, 5, hour=2),
            make_airing(4, 4, hour=2),
            make_airing(5, 22, hour=3),
        ],
    )
    harness.run_and_die_before_writing("marks", monkeypatch)
    result = rows_of(harness.finish())
    reopened = sorted((row["date"].day, row["max_days_behind"]) for row in result)
    assert reopened == [(4, 8), (22, 8)]
    late_rows = rows_of(BatchLog(spark, tmp_path / "job" / "late").read())
    assert sorted(row["airing_id"] for row in late_rows) == [4, 5]


def test_thirty_day_window_is_exact_and_keeps_late_rows(spark, tmp_path):
    # This 30-day window spans a daylight saving time change in New York.
    logged_at = dt.datetime(2024, 3, 1, 7)
    window = dt.timedelta(days=30)
    harness = StreamHarness(
        spark, tmp_path, keep_billed_estimates, "airings", "airing_corrections"
    )

    def write_airing_and_bills(airing_id, received_at, delays):
        keys = {"airing_id": airing_id, "advertiser_id": 1}
        bill = {**keys, "change_type": "upsert", "airing_cost": 9}
        harness.land(
            "airings", [{**keys, "airing_cost": 0, "received_at": received_at}]
        )
        arrivals = enumerate((received_at + delay for delay in delays), airing_id)
        bills = [
            {**bill, "correction_id": n, "received_at": time} for n, time in arrivals
        ]
        harness.land("airing_corrections", bills)

    epsilon = dt.timedelta.resolution
    write_airing_and_bills(
        0, logged_at, [-epsilon, dt.timedelta(), window, window + epsilon]
    )
    assert sorted(row["correction_id"] for row in rows_of(harness.finish())) == [1, 2]

    write_airing_and_bills(10, logged_at + 2 * window, [epsilon])
    harness.finish()
    write_airing_and_bills(20, logged_at - 9 * window, [epsilon])
    assert sorted(row["correction_id"] for row in rows_of(harness.finish())) == [
        1,
        2,
        10,
        20,
    ]


def test_pre_epoch_spot_is_not_dropped_as_late(spark, tmp_path):
    spot = {"airing_id": 1, "advertiser_id": 1, "received_at": dt.datetime(1900, 1, 1)}
    bill = {**spot, "correction_id": 1, "change_type": "upsert", "airing_cost": 9}
    harness = StreamHarness(
        spark, tmp_path, keep_billed_estimates, "airings", "airing_corrections"
    )
    harness.land("airings", [{**spot, "airing_cost": 0}] * 3)
    harness.land("airing_corrections", [bill] * 2)
    assert harness.finish().count() == 1


def test_streamed_lines_are_aggregated_and_quarantined_exactly_once(
    spark, tmp_path, monkeypatch
):
    # The last line of the first file and the header of the second are corrupted on purpose.
    files = {
        1: small_campaign.AIRINGS_CSV
        + "2021-01-02,5,0,1,0,0,Network,30\n2021-01-02,TBD,0,1,0,0,PI,30",
        2: small_campaign.AIRINGS_CSV.replace("Airing_Cost", "Price"),
    }
    harness = StreamHarness(spark, tmp_path, keep_upload_totals, "upload_lines")

    def write_lines(line_numbers):
        metadata = {"file_kind": "airings", "file_charset": "UTF-8"}
        lines = [
            {
                **metadata,
                "upload_id": upload_id,
                "line_no": line_no,
                "line_bytes": line.encode(),
            }
            for upload_id, text in files.items()
            for line_no, line in enumerate(text.splitlines(), 1)
            if line_no in line_numbers
        ]
        harness.land("upload_lines", lines)

    write_lines([1])
    harness.finish()
    write_lines([2])
    harness.run_and_lose_the_commit()
    write_lines(range(3, 99))
    harness.run_and_die_before_writing("table", monkeypatch)

    second_day = rows_of(harness.finish().filter("date = '2021-01-02'"))
    assert [(row["airing_count"], row["cost"]) for row in second_day] == [(3, 155)]
    reason_counts = (
        BatchLog(spark, tmp_path / "job" / "quarantine")
        .read()
        .groupBy("reason")
        .count()
    )
    assert dict(reason_counts.collect()) == {
        "bad record": 1,
        "the header lacks Airing_Cost": 15,
    }


def test_running_query_processes_new_input_files(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, keep_current_kpi, "kpi")
    harness.land("kpi", [])
    job = harness.job()
    query = job.follow("0 seconds")
    try:
        for half in split_at_arrival_tie(awkward_dir, "kpi"):
            write_rows(tmp_path / "partial", "kpi", half)
            (tmp_path / "partial").rename(
                tmp_path / "kpi" / f"from-{half[0]['kpi_row_id']}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), awkward_dir, load_sql("kpi_revisions"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
