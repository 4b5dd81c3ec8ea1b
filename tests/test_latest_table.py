"""Large batches of versions are deduplicated, stored and read without shuffling every row."""

import re

from mixprep.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from mixprep.sources import keyed_table
from mixprep.sources.latest_table import LatestVersionTable
from tests.support import session_settings

LOW_BROADCAST_LIMIT_CONF = {
    BROADCAST_LIMIT_SETTING: "500",
    ROWS_PER_SALT_SETTING: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_read_shuffles_only_updated_keys(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_PART", 300, raising=False)
    table = LatestVersionTable(spark, tmp_path, ["id"], "sent", "versions")
    hot_key_df = spark.range(400).selectExpr("0L AS id", "2 + id % 200 AS sent")
    with session_settings(spark, LOW_BROADCAST_LIMIT_CONF):
        table.upsert(spark.range(1_000).selectExpr("id", "1L AS sent"), "first")
        table.upsert(
            spark.range(995, 2_000).selectExpr("id", "2L AS sent").union(hot_key_df),
            "next",
        )
        latest_df = table.read()
        latest_df.explain()
        actual = sorted(latest_df.collect())
    other_key_rows = [
        (key, 1 + (key >= 995), 1 + (995 <= key < 1_000)) for key in range(1, 2_000)
    ]
    assert actual == [(0, 201, 201), *other_key_rows]
    plan_nodes = re.findall(r"Exchange hash|Left\w+|FileScan", capsys.readouterr().out)
    assert plan_nodes == [
        "Exchange hash",
        "LeftSemi",
        "FileScan",
        "LeftAnti",
        "FileScan",
    ]
