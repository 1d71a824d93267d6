"""Compare every query that has reference SQL against DuckDB on provided, edge-case and empty tables."""

import re

import pytest

from kerbside.queries import (
    dashboard,
    exploration,
    features,
    ingestion,
    quality,
    quotes,
    zones,
)
from tests.comparing import assert_matches_sql, physical_plan

REFERENCE_SQL_BY_QUERY = {
    ingestion.clean_trips: ingestion.CLEAN_TRIPS_SQL,
    ingestion.quarantine_rejected_trips: ingestion.REJECTED_TRIPS_SQL,
    ingestion.cleaning_rule_report: ingestion.CLEANING_RULE_REPORT_SQL,
    ingestion.unify_drifting_months: ingestion.UNIFIED_TRIPS_SQL,
    ingestion.schema_drift_report: ingestion.SCHEMA_DRIFT_SQL,
    quality.monthly_file_audit: quality.MONTHLY_FILE_AUDIT_SQL,
    quality.repeated_trips: quality.REPEATED_TRIPS_SQL,
    quality.refunded_trips: quality.REFUNDED_TRIPS_SQL,
    quality.corrected_tip_trips: quality.CORRECTED_TIP_TRIPS_SQL,
    quality.total_amount_reconciliation: quality.RECONCILED_TOTALS_SQL,
    quality.primary_key_check: quality.PRIMARY_KEY_CHECK_SQL,
    quality.foreign_key_orphans: quality.FOREIGN_KEY_ORPHANS_SQL,
    quality.text_length_check: quality.TEXT_LENGTH_CHECK_SQL,
    quality.non_null_counts: quality.NON_NULL_COUNTS_SQL,
    dashboard.kpi_overview: dashboard.KPI_OVERVIEW_SQL,
    dashboard.trips_by_hour: dashboard.TRIPS_BY_HOUR_SQL,
    dashboard.revenue_by_hour: dashboard.REVENUE_BY_HOUR_SQL,
    dashboard.revenue_per_minute_by_hour: dashboard.REVENUE_PER_MINUTE_SQL,
    dashboard.revenue_by_weekday: dashboard.REVENUE_BY_WEEKDAY_SQL,
    dashboard.borough_metrics: dashboard.BOROUGH_METRICS_SQL,
    dashboard.zone_metrics: dashboard.ZONE_METRICS_SQL,
    dashboard.zone_map_color_scale: dashboard.ZONE_MAP_COLOR_SCALE_SQL,
    dashboard.borough_map_color_scale: dashboard.BOROUGH_MAP_COLOR_SCALE_SQL,
    dashboard.ratecode_breakdown: dashboard.RATECODE_BREAKDOWN_SQL,
    dashboard.vendor_breakdown: dashboard.VENDOR_BREAKDOWN_SQL,
    dashboard.payment_breakdown: dashboard.PAYMENT_BREAKDOWN_SQL,
    dashboard.amount_correlations: dashboard.AMOUNT_CORRELATIONS_SQL,
    dashboard.profit_and_fee_share: dashboard.PROFIT_AND_FEE_SHARE_SQL,
    dashboard.calendar_rollup: dashboard.CALENDAR_ROLLUP_SQL,
    dashboard.dashboard_summary_table: dashboard.DASHBOARD_SUMMARY_SQL,
    dashboard.refresh_dashboard: dashboard.DASHBOARD_SIZES_SQL,
    exploration.amount_histogram: exploration.AMOUNT_HISTOGRAM_SQL,
    exploration.amount_density: exploration.AMOUNT_DENSITY_SQL,
    exploration.top_zones_by_revenue: exploration.TOP_ZONES_SQL,
    exploration.borough_mean_amount_and_tip: exploration.BOROUGH_MEANS_SQL,
    exploration.payment_trips_and_tips: exploration.PAYMENT_TRIPS_AND_TIPS_SQL,
    exploration.trips_by_ratecode: exploration.TRIPS_BY_RATECODE_SQL,
    exploration.borough_flows: exploration.BOROUGH_FLOWS_SQL,
    exploration.borough_flow_matrix: exploration.BOROUGH_FLOW_MATRIX_SQL,
    exploration.zone_pair_summary: exploration.ZONE_PAIR_SUMMARY_SQL,
    exploration.exploration_report: exploration.EXPLORATION_SIZES_SQL,
    zones.read_zone_lookup: zones.ZONE_LOOKUP_SQL,
    zones.upsert_zone_dimension: zones.UPSERTED_ZONES_SQL,
    zones.read_zone_shapes: zones.ZONE_SHAPES_SQL,
    zones.zone_map_layer: zones.ZONE_MAP_LAYER_SQL,
    quotes.label_quote_requests: quotes.QUOTE_LABELS_SQL,
    quotes.assign_quote_zones: quotes.QUOTE_ZONES_SQL,
    quotes.route_metrics: quotes.ROUTE_METRICS_SQL,
    quotes.quote_features: quotes.QUOTE_FEATURES_SQL,
    quotes.quote_demand_by_zone: quotes.QUOTE_DEMAND_SQL,
    quotes.quoted_routes_against_history: quotes.ROUTES_AGAINST_HISTORY_SQL,
    features.realistic_trips: features.REALISTIC_TRIPS_SQL,
    features.training_features: features.TRAINING_FEATURES_SQL,
    features.exploration_features: features.EXPLORATION_FEATURES_SQL,
    features.feature_correlations: features.FEATURE_CORRELATIONS_SQL,
    features.distinct_category_values: features.VOCABULARY_SQL,
    features.fare_baseline_error: features.BASELINE_ERROR_SQL,
    features.check_score_requests: features.REQUEST_VERDICTS_SQL,
    features.score_request_faults: features.REQUEST_FAULTS_SQL,
    features.encode_request_categories: features.ENCODED_REQUESTS_SQL,
    features.request_feature_drift: features.FEATURE_DRIFT_SQL,
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert_matches_sql(result, REFERENCE_SQL_BY_QUERY[query], data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
