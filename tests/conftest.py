"""Shared fixtures: the Spark session and the input data directories."""

import os

import pytest

from mixprep.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # A larger codegen cache and less UI history speed up thousands of small jobs.
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # No result may depend on the time zone, so the tests use one with daylight saving.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic tables for about fifty advertisers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with nulls, ties, duplicates and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def early_dir(tmp_path_factory):
    """An earlier snapshot of the edge-case tables, missing every third row regardless of timestamp."""
    tables = {
        name: rows[1::3] + rows[2::3]
        for name, rows in generate_edge_case_tables(seed=7).items()
    }
    return write_tables(tmp_path_factory.mktemp("early"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
