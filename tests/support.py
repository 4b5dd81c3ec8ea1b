"""Helpers for building input tables and comparing results."""

import json
import math
import re
import uuid
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mixprep.sources.file_system import Folder
from mixprep.sources.published import MANIFEST
from mixprep.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class StageMetrics(NamedTuple):
    """Input records, shuffle write records and shuffle write bytes of a Spark stage."""

    read: int
    shuffled: int
    shuffled_bytes: int


def write_rows(path, table, rows):
    """Write dicts as a Parquet file with the schema of an input table. Missing keys become null."""
    columns = (column.split() for column in re.split(r",\s", SCHEMAS[table]))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_table_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_duckdb(data_dir, query):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def rows_of(frame):
    """Collect a DataFrame as a list of dicts."""
    return frame.toArrow().to_pylist()


def read_index(folder):
    """Read the index of the current files via the manifest, as a non-Spark consumer would."""
    index_dir = (
        Path(folder) / json.loads((Path(folder) / MANIFEST).read_text())["index"]
    )
    return pd.concat(map(pd.read_csv, index_dir.glob("*.csv")))


def count_scanned_rows(frame):
    """Execute ``frame`` and count the rows read by its file scans. AQE must be disabled."""
    frame.collect()
    scans = frame._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = (scans.apply(i).metrics() for i in range(scans.size()))
    return sum(
        metrics.apply("numOutputRows").value()
        for metrics in scan_metrics
        if metrics.contains("numFiles")
    )


def assert_same_rows(actual, expected, rel=1e-9, near_zero=1e-9):
    """Compare lists of dicts in any order: floats within a tolerance, everything else exactly."""

    def sort_key(row):
        return [
            repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[name], float):
                is_match = math.isclose(
                    actual_row[name], value, rel_tol=rel, abs_tol=near_zero
                )
            else:
                is_match = actual_row[name] == value
            assert (
                is_match
            ), f"{name} differs:\n     got {actual_row}\n  wanted {expected_row}"


def assert_matches_sql(frame, data_dir, query):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    actual = frame.toArrow()
    expected = query_duckdb(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tasks_by_stage(spark):
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    task_counts.extend(stage.numTasks for stage in stages if stage)


@contextmanager
def stage_metrics(spark):
    """Yield a list that is populated on exit with ``StageMetrics`` for each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        status_store.lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    metrics.extend(
        StageMetrics(
            stage.inputRecords(), stage.shuffleWriteRecords(), stage.shuffleWriteBytes()
        )
        for stage in stages
    )


@contextmanager
def stopped_before_the_manifest(monkeypatch, skip=0, holding=""):
    """Inject a failure after the data files are written but before the manifest is published.

    Only manifest writes containing the text ``holding`` are affected. The first ``skip`` of them
    succeed and the next raises ``OSError``, which the block is expected to propagate.
    """
    original_write_text = Folder.write_text
    remaining_skips = iter(range(skip))

    def failing_write_text(folder, name, text):
        if name == MANIFEST and holding in text and next(remaining_skips, None) is None:
            raise OSError("stopped")
        original_write_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_text", failing_write_text)
        yield
