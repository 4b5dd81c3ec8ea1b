"""Every job that can be expressed in SQL matches its reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mixprep.plans.audits import airing_log, drift, feeds, matrix_rules, prices, sales
from mixprep.plans.features import adstock, competition, screening, transforms
from mixprep.plans.matrices import breakdowns, export, from_feeds
from mixprep.plans.reports import flights, launches, spend
from mixprep.plans.upkeep import backfill, corrections, history, refresh, vehicle_days
from mixprep.plans.uploads import charsets
from mixprep.sql_text import load_sql
from mixprep.streaming import billing, late_airings, live_matrix, totals, versions
from tests.support import assert_matches_sql

JOBS_WITH_MATCHING_SQL_NAME = [
    from_feeds.dense_matrix,
    from_feeds.dense_matrix_impressions,
    from_feeds.sparse_matrix,
    from_feeds.portfolio_matrix,
    from_feeds.feed_order_matrix,
    corrections.corrected_dense_matrix,
    corrections.correction_impact,
    history.airing_history,
    export.export_matrix_files,
    breakdowns.ad_length_counts,
    breakdowns.ad_length_matrix,
    breakdowns.ad_length_cut_matrix,
    breakdowns.daypart_cut_matrix,
    transforms.model_calendar,
    transforms.centered_features,
    transforms.weekly_matrix,
    transforms.lagged_media_features,
    adstock.adstock_carryover,
    screening.vehicle_activity,
    screening.weekday_profile,
    screening.feature_correlations,
    screening.lag_correlations,
    matrix_rules.daily_source_coverage,
    matrix_rules.preset_differences,
    matrix_rules.spine_start_audit,
    airing_log.classified_airings,
    airing_log.category_reconciliation,
    airing_log.cost_fallback_audit,
    airing_log.estimate_calibration,
    airing_log.placement_spelling_audit,
    airing_log.repeated_airing_overcount,
    feeds.input_quality_profile,
    feeds.repeated_daily_keys,
    sales.kpi_gaps,
    sales.kpi_outlier_days,
    drift.run_input_drift,
    prices.media_price_audit,
    spend.daily_category_totals,
    spend.channel_mix,
    spend.placement_spend_rollup,
    spend.top_network_cuts,
    flights.campaign_flights,
    launches.campaign_launch_lift,
    competition.share_of_voice,
    charsets.upload_charset_audit,
]

SQL_NAME_BY_JOB = {
    **{job: job.__name__ for job in JOBS_WITH_MATCHING_SQL_NAME},
    corrections.merge_airing_corrections: "corrected_spots",
    vehicle_days.upsert_vehicle_days: "vehicle_days",
    refresh.refresh_dense_matrix: "matrix_changes",
    backfill.backfill_category_totals: "monthly_category_totals",
    totals.stream_category_totals: "daily_category_costs",
    totals.stream_trailing_spend: "trailing_spend",
    versions.stream_latest_airings: "spot_deliveries",
    versions.stream_current_kpi: "kpi_revisions",
    live_matrix.stream_dense_matrix: "dense_matrix",
    late_airings.stream_late_airings: "reopened_days",
    billing.stream_billed_estimates: "billed_estimates",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs concurrently, since on small tables each one mostly waits for Spark."""

    def compare(job):
        assert_matches_sql(
            job(spark, data_dir), data_dir, load_sql(SQL_NAME_BY_JOB[job])
        )

    tests = (test for test in request.session.items if test.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_NAME_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
