"""Test that each query expressible in SQL returns exactly the same rows as its reference SQL."""

import pytest

from buycast.queries import (
    baseline,
    baseline_sql,
    datasets,
    datasets_sql,
    diagnostics,
    diagnostics_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    ingest.action_files_load: ingest_sql.VALID_ACTION_LINES,
    ingest.action_files_audit: ingest_sql.LINES_PER_VERDICT,
    ingest.category_extract: ingest_sql.TARGET_CATEGORY_LINES,
    ingest.category_window_slice: ingest_sql.TARGET_CATEGORY_LOOKBACK,
    ingest.all_category_window_slice: ingest_sql.ALL_CATEGORY_HISTORY,
    ingest.action_log_quality: ingest_sql.QUALITY_ISSUES_PER_DELIVERY_DATE,
    ingest.profile_coverage: ingest_sql.PROFILE_GAPS_PER_CATEGORY,
    features.profile_indicators: features_sql.PROFILE_INDICATORS,
    features.cumulative_category_features: features_sql.CUMULATIVE_FEATURES,
    features.all_category_features: features_sql.ALL_CATEGORY_FEATURES,
    features.last_day_features: features_sql.LAST_DAY_FEATURES,
    features.day_window_features: features_sql.DAY_WINDOW_FEATURES,
    features.hour_window_features: features_sql.HOUR_WINDOW_FEATURES,
    features.item_statistics_windows: features_sql.PRODUCT_STATISTICS_PER_WINDOW,
    features.user_item_counts: features_sql.COUNTS_PER_USER_AND_PRODUCT,
    features.latest_action_per_user: features_sql.LATEST_ACTION_AND_PURCHASE,
    features.features_before_each_purchase: features_sql.FEATURES_AT_EACH_PURCHASE,
    datasets.candidate_users: datasets_sql.CANDIDATES_PER_CUTOFF,
    datasets.purchase_labels: datasets_sql.BUYERS_PER_CUTOFF,
    datasets.multi_horizon_labels: datasets_sql.LABELS_PER_HORIZON,
    datasets.class_weights: datasets_sql.WEIGHTED_CANDIDATES,
    datasets.truth_snapshots: datasets_sql.PURCHASES_PER_WINDOW,
    datasets.training_set: datasets_sql.TRAINING_SET,
    datasets.scoring_set: datasets_sql.SCORING_SET,
    datasets.sliding_training_set: datasets_sql.STACKED_TRAINING_SETS,
    datasets.every_category_training_set: datasets_sql.TRAINING_SET_PER_CATEGORY,
    datasets.event_log_training_set: datasets_sql.COMPACT_EVENT_TRAINING_SET,
    maintenance.feature_snapshot_backfill: maintenance_sql.DAILY_SNAPSHOTS,
    maintenance.daily_rollup_merge: maintenance_sql.COUNTS_PER_DATE_USER_AND_CATEGORY,
    maintenance.cumulative_features_roll_forward: maintenance_sql.CUMULATIVE_FEATURES_AT_FORECAST,
    maintenance.late_row_snapshot_repair: maintenance_sql.USERS_CHANGED_BY_LATE_ROWS,
    baseline.submission_export: baseline_sql.MOST_ACTIVE_USERS,
    baseline.submission_file_f11: baseline_sql.BACKTEST_METRICS,
    baseline.top_users_per_category: baseline_sql.MOST_ACTIVE_USERS_PER_CATEGORY,
    baseline.hits_and_misses: baseline_sql.OUTCOME_PER_USER,
    baseline.f11_by_list_size: baseline_sql.METRICS_PER_LIST_SIZE,
    baseline.lift_by_decile: baseline_sql.LIFT_PER_DECILE,
    baseline.rolling_baseline_f11: baseline_sql.METRICS_PER_CUTOFF,
    exploration.candidate_lookback_coverage: exploration_sql.COVERAGE_PER_LOOKBACK,
    exploration.label_balance_by_cutoff: exploration_sql.LABEL_BALANCE_PER_CUTOFF,
    exploration.purchase_rate_by_profile: exploration_sql.PURCHASE_RATE_PER_PROFILE_GROUP,
    exploration.purchase_rate_by_recency: exploration_sql.PURCHASE_RATE_PER_RECENCY,
    exploration.sku_conversion_ratios: exploration_sql.CONVERSION_PER_PRODUCT,
    exploration.time_to_purchase: exploration_sql.TIME_TO_PURCHASE_PER_CATEGORY,
    diagnostics.feature_summary: diagnostics_sql.SUMMARY_PER_FEATURE,
    diagnostics.feature_label_auc: diagnostics_sql.AUC_PER_FEATURE,
    diagnostics.redundant_feature_pairs: diagnostics_sql.STRONGLY_CORRELATED_PAIRS,
    diagnostics.feature_drift: diagnostics_sql.DRIFT_PER_FEATURE,
    streams.stream_category_extract: streams_sql.TARGET_CATEGORY_ACTIONS,
    streams.stream_daily_user_counts: streams_sql.ON_TIME_COUNTS_PER_DAY,
    streams.stream_trailing_hour_features: streams_sql.COUNTS_PER_SLIDING_WINDOW,
    streams.stream_user_state: streams_sql.STATE_PER_USER,
    streams.stream_label_join: streams_sql.LABELS_OF_DAILY_ACTIVE_USERS,
    streams.stream_submission_f11: streams_sql.LIST_METRICS_PER_HOUR,
}


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, messy_shop, query):
    assert_matches_sql(
        query(spark, messy_shop), REFERENCE_SQL_BY_QUERY[query], messy_shop
    )
