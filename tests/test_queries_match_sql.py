"""Compare each exact batch query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from ebbwatch.operators import skew
from ebbwatch.plans import (
    backfill,
    backfill_sql,
    cleaning,
    cleaning_sql,
    clustering,
    clustering_sql,
    export,
    export_sql,
    feed,
    feed_sql,
    labels,
    labels_sql,
    landing,
    landing_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    retention,
    retention_sql,
    risk,
    risk_sql,
    segments,
    segments_sql,
    updates,
    updates_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    export.description_round_trip: export_sql.ROUND_TRIP_MISMATCHES,
    landing.csv_load_raw_tables: landing_sql.LINE_LEDGER,
    landing.csv_infer_column_types: landing_sql.COLUMN_TYPES,
    cleaning.parse_customer_text: cleaning_sql.TYPED_CUSTOMERS,
    cleaning.parse_service_text: cleaning_sql.TYPED_SERVICES,
    cleaning.parse_contract_text: cleaning_sql.TYPED_CONTRACTS,
    cleaning.impute_numeric_means: cleaning_sql.FILLED_WITH_MEANS,
    quality.key_violations: quality_sql.ID_VIOLATIONS,
    quality.join_loss_audit: quality_sql.JOIN_LOSSES,
    quality.parse_fallback_profile: quality_sql.FALLBACK_PROFILE,
    quality.quarantine_bad_customers: quality_sql.VALIDATED_CUSTOMERS,
    quality.billing_anomalies: quality_sql.IMPLAUSIBLE_AMOUNTS,
    reports.contract_payment_report: reports_sql.BILLING_COHORTS,
    reports.demographic_revenue_report: reports_sql.HOUSEHOLD_COHORTS,
    reports.charge_range_report: reports_sql.CHARGE_RANGE_COHORTS,
    reports.dashboard_summary: reports_sql.KPIS,
    reports.churn_cohort_subtotals: reports_sql.COHORT_SUBTOTALS,
    reports.charge_bin_comparison: reports_sql.CHARGE_RANGE_SEGMENT_OVERLAP,
    reports.service_feature_churn: reports_sql.CHURN_BY_SERVICE_FEATURE,
    segments.segment_membership: segments_sql.MEMBERSHIPS,
    segments.segment_tenure_histogram: segments_sql.TENURE_HISTOGRAM,
    segments.segment_churn_rates: segments_sql.SEGMENT_CHURN_RATES,
    segments.churn_driver_ranking: segments_sql.CHURN_DRIVERS,
    segments.delivery_segment_drift: segments_sql.SEGMENT_DRIFT,
    clustering.cluster_silhouette: clustering_sql.SILHOUETTE_SCORES,
    labels.stored_cluster_churn_rates: labels_sql.CLUSTER_CHURN_RATES,
    labels.stored_cluster_labels: labels_sql.CUSTOMER_LABELS,
    labels.label_share_by_family: labels_sql.LABEL_SHARES,
    risk.risk_tier_tables: risk_sql.SCORED_CUSTOMERS,
    risk.risk_summary: risk_sql.TIER_SUMMARY,
    risk.risk_points_breakdown: risk_sql.POINTS_BREAKDOWN,
    risk.family_agreement: risk_sql.FAMILY_OVERLAPS,
    risk.risk_threshold_sweep: risk_sql.THRESHOLD_SWEEP,
    risk.risk_tier_backtest: risk_sql.TIER_BACKTEST,
    risk.revenue_at_risk: risk_sql.REVENUE_BY_TIER,
    risk.high_risk_call_list: risk_sql.CALL_LIST,
    risk.score_new_delivery: risk_sql.SCORED_DELIVERY,
    retention.retention_curve: retention_sql.RETENTION_CURVE,
    retention.revenue_forecast: retention_sql.REVENUE_FORECAST,
    updates.merge_delivery_into_subscribers: updates_sql.MERGED_CUSTOMERS,
    updates.apply_contract_feed: updates_sql.UPDATED_CUSTOMERS,
    updates.tier_migration: updates_sql.TIER_TRANSITIONS,
    backfill.backfill_landed_deliveries: backfill_sql.DELIVERY_LEDGER,
    feed.contract_history_periods: feed_sql.VALIDITY_PERIODS,
    feed.month_end_dashboard: feed_sql.MONTH_END_KPIS,
    feed.monthly_revenue_movements: feed_sql.REVENUE_MOVEMENTS,
    feed.win_back_report: feed_sql.WIN_BACKS,
    feed.late_message_cutoffs: feed_sql.MISSED_MESSAGES,
    feed.approx_frequent_customers: feed_sql.FREQUENT_CUSTOMERS,
}

ID_JOIN_QUERIES = [
    quality.key_violations,
    quality.quarantine_bad_customers,
    risk.score_new_delivery,
    updates.merge_delivery_into_subscribers,
    updates.apply_contract_feed,
    updates.tier_migration,
    backfill.backfill_landed_deliveries,
    feed.approx_frequent_customers,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("query", ID_JOIN_QUERIES)
def test_query_matches_sql_with_hot_keys_and_no_broadcast(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@pytest.mark.parametrize("listed", [2, 1000])
def test_validity_periods_are_independent_of_hot_key_limit(
    spark, data_dir, monkeypatch, listed
):
    monkeypatch.setattr(skew, "BUSY_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", listed)
    periods = feed.contract_history_periods(spark, data_dir)
    assert_matches_sql(periods, feed_sql.VALIDITY_PERIODS, data_dir)
