"""Test that model run configs match a strict JSON parser and produce the expected matrices."""

import json
import math
from collections import defaultdict
from functools import cache
from pathlib import Path

from mixprep.plans.matrices.runs import configured_run_matrices, resolve_run_configs
from mixprep.sources.published import PublishedFolder, read_published
from mixprep.sql_text import load_sql
from mixprep.vocabulary import VEHICLES, WEEKDAYS
from tests.support import assert_same_rows, query_duckdb, rows_of, read_table_rows


def resolve_run_config(run):
    keys = {"run_id": run["run_id"], "advertiser_id": run["advertiser_id"]}
    try:
        config = json.loads(run["config_json"], parse_constant=int)
    except (TypeError, ValueError):
        config = None
    if not isinstance(config, dict):
        settings = dict.fromkeys(["measure", "kpi_name", "day_of_week"])
        return {**keys, "status": "bad_config", **settings}
    kpi = config.get("dependentVariable", "Sales")
    is_valid_kpi = kpi in ("Sales", "Visits", "Leads")
    use_impressions = config.get("mediaCategoryIndependentVariable") == "impressions"
    return {
        **keys,
        "status": "ok" if is_valid_kpi else "bad_kpi",
        "measure": "impressions" if use_impressions else "cost",
        "kpi_name": kpi if is_valid_kpi else None,
        "day_of_week": config.get("includeDayOfWeekVariable", True) == 1,
    }


@cache
def sparse_rows(data_dir, measure):
    """Return sparse matrix rows with all KPIs, grouped by advertiser.

    For the impressions measure, impressions are substituted into the cost columns.
    """
    airings_select, vehicles_select = "*", "*"
    if measure == "impressions":
        airings_select = (
            "* REPLACE (impressions AS airing_cost, 0 AS airing_estimated_value)"
        )
        vehicles_select = f"* REPLACE ({', '.join(f'{v}_impressions AS {v}_spend' for v in VEHICLES)})"
    query = f"""
        WITH airings AS (SELECT {airings_select} FROM main.airings),
        vehicles AS (SELECT {vehicles_select} FROM main.vehicles)
        SELECT m.*, sales, visits, leads
        FROM ({load_sql("sparse_matrix")}) AS m
        JOIN ({load_sql("current_kpi")}) USING (advertiser_id, date)
    """
    rows_by_advertiser = defaultdict(list)
    for row in query_duckdb(data_dir, query).to_pylist():
        rows_by_advertiser[row["advertiser_id"]].append(row)
    return rows_by_advertiser


def reference_run_rows(data_dir, run):
    for source_row in sparse_rows(data_dir, run["measure"])[run["advertiser_id"]]:
        row = {"run_id": run["run_id"]}
        for name, value in source_row.items():
            is_amount = name.endswith(("_raw", "_spend")) and value is not None
            row[name.replace("_spend", "_value")] = float(value) if is_amount else value
        kpi_values = {
            name: row.pop(name.lower()) for name in ("Sales", "Visits", "Leads")
        }
        kpi = kpi_values[run["kpi_name"]]
        row["kpi_raw"] = kpi = (
            float(kpi) if kpi is not None and math.isfinite(kpi) else None
        )
        row["kpi_log"] = None if kpi is None or kpi < 0 else math.log(kpi or 1)
        yield row if run["day_of_week"] else row | dict.fromkeys(WEEKDAYS)


def test_resolved_configs_match_strict_json_parser(spark, data_dir):
    expected = [
        resolve_run_config(run) for run in read_table_rows(data_dir, "model_runs")
    ]
    assert_same_rows(rows_of(resolve_run_configs(spark, data_dir)), expected)


def test_each_run_produces_matrix_or_is_rejected(spark, data_dir, tmp_path):
    runs = [resolve_run_config(run) for run in read_table_rows(data_dir, "model_runs")]
    accepted = [run for run in runs if run["status"] == "ok"]
    expected = [row for run in accepted for row in reference_run_rows(data_dir, run)]
    assert_same_rows(
        rows_of(configured_run_matrices(spark, data_dir, tmp_path)), expected
    )

    rejected = rows_of(read_published(spark, f"{tmp_path}/refused"))
    assert {row["run_id"]: row["reason"] for row in rejected} == {
        run["run_id"]: run["status"] for run in runs if run not in accepted
    }
    output_dir = Path(PublishedFolder(spark, f"{tmp_path}/matrices").current().path)
    for run in accepted:
        row_count = sum(row["run_id"] == run["run_id"] for row in expected)
        csv_texts = [
            path.read_text()
            for path in output_dir.glob(f"files/run_id={run['run_id']}.csv")
        ]
        assert [text.count("\n") - 1 for text in csv_texts] == [row_count] * bool(
            row_count
        )
        assert all(("Monday" in text) == run["day_of_week"] for text in csv_texts)
