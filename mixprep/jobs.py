"""Registry of all jobs. Each takes a SparkSession and the directory of the input tables."""

from mixprep.models.ad_length import ad_length_regression
from mixprep.models.carryover import adstock_decay_search
from mixprep.models.collinearity import (
    prune_collinear_channels,
    variance_inflation_factors,
)
from mixprep.models.constrained import nonnegative_mix_regression, ridge_mix_regression
from mixprep.models.forecast import sales_holdout_forecast
from mixprep.models.hierarchical import hierarchical_mix_model
from mixprep.models.imputation import impute_missing_sales
from mixprep.models.networks import network_sales_effects
from mixprep.models.planning import (
    budget_reallocation,
    channel_contributions,
    weekly_sales_decomposition,
)
from mixprep.models.pooled import pooled_mix_regression
from mixprep.models.prices import estimate_airing_prices
from mixprep.models.regression import mix_regression, mix_regression_diagnostics
from mixprep.models.reliability import bootstrap_channel_intervals, rolling_backtest
from mixprep.models.saturation import saturation_response_curves
from mixprep.plans.audits.airing_log import (
    category_reconciliation,
    classified_airings,
    cost_fallback_audit,
    estimate_calibration,
    placement_spelling_audit,
    repeated_airing_overcount,
)
from mixprep.plans.audits.drift import run_input_drift
from mixprep.plans.audits.feeds import input_quality_profile, repeated_daily_keys
from mixprep.plans.audits.matrix_rules import (
    daily_source_coverage,
    preset_differences,
    spine_start_audit,
)
from mixprep.plans.audits.prices import media_price_audit
from mixprep.plans.audits.sales import kpi_gaps, kpi_outlier_days
from mixprep.plans.features.adstock import adstock_carryover
from mixprep.plans.features.competition import share_of_voice
from mixprep.plans.features.screening import (
    feature_correlations,
    lag_correlations,
    vehicle_activity,
    weekday_profile,
)
from mixprep.plans.features.transforms import (
    centered_features,
    lagged_media_features,
    model_calendar,
    weekly_matrix,
)
from mixprep.plans.matrices.breakdowns import (
    ad_length_counts,
    ad_length_cut_matrix,
    ad_length_matrix,
    daypart_cut_matrix,
)
from mixprep.plans.matrices.export import export_matrix_files
from mixprep.plans.matrices.from_feeds import (
    dense_matrix,
    dense_matrix_impressions,
    feed_order_matrix,
    portfolio_matrix,
    sparse_matrix,
)
from mixprep.plans.matrices.runs import configured_run_matrices, resolve_run_configs
from mixprep.plans.reports.flights import campaign_flights
from mixprep.plans.reports.launches import campaign_launch_lift
from mixprep.plans.reports.spend import (
    channel_mix,
    daily_category_totals,
    placement_spend_rollup,
    top_network_cuts,
)
from mixprep.plans.upkeep.backfill import backfill_category_totals
from mixprep.plans.upkeep.corrections import (
    corrected_dense_matrix,
    correction_impact,
    merge_airing_corrections,
)
from mixprep.plans.upkeep.history import airing_history
from mixprep.plans.upkeep.refresh import refresh_dense_matrix
from mixprep.plans.upkeep.vehicle_days import upsert_vehicle_days
from mixprep.plans.uploads.charsets import upload_charset_audit
from mixprep.plans.uploads.loading import (
    load_airing_csv,
    load_kpi_csv,
    load_vehicle_csv,
)
from mixprep.plans.uploads.matrices import dense_matrix_from_csv, sparse_matrix_from_csv
from mixprep.plans.uploads.validation import validate_uploads
from mixprep.streaming.billing import stream_billed_estimates
from mixprep.streaming.late_airings import stream_late_airings
from mixprep.streaming.live_matrix import stream_dense_matrix
from mixprep.streaming.totals import stream_category_totals, stream_trailing_spend
from mixprep.streaming.upload_totals import stream_csv_category_totals
from mixprep.streaming.versions import stream_current_kpi, stream_latest_airings

__all__ = sorted(name for name, value in globals().items() if callable(value))
