"""Tests for training and scoring sets and the query plans that build them."""

from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from buycast.errors import DuplicateKeyError, FeatureMismatchError
from buycast.features.assembly import FeatureAssembler, scoring_set, training_set
from buycast.features.catalogue import build_feature_catalogue
from buycast.features.feature_set import FeatureSet
from buycast.operators.skew import by_user, find_heavy_users
from buycast.queries.datasets_sql import named_features_sql
from buycast.queries.shop_sql import cutoffs
from buycast.reports import feature_checks
from buycast.session import temporary_settings
from buycast.settings import Task
from tests.compare import assert_matches_sql, assert_same_rows
from tests.messy_shop import HOT_USER
from tests.rows import action, action_log, collect_sorted

CUTOFF = date(2016, 4, 11)


@pytest.fixture(scope="module")
def training(actions, profiles):
    return training_set(actions, profiles, [CUTOFF]).materialized()


def test_default_catalogue_has_206_features_in_five_families():
    family_counts = Counter(
        feature.family for feature in set(build_feature_catalogue(Task()))
    )
    assert family_counts == {
        "day": 128,
        "hour": 21,
        "profile": 12,
        "cumulative": 42,
        "all_cate": 3,
    }


def test_feature_columns_match_reference_sql(training, messy_shop):
    query = f"SELECT * EXCLUDE (cate) FROM {named_features_sql(cutoffs(str(CUTOFF)))}"
    assert_matches_sql(training.to_columns(), query, messy_shop)


def test_actions_at_or_after_cutoff_do_not_leak_into_features(
    training, actions, profiles
):
    pre_cutoff_df = actions.filter(
        "action_time < TIMESTAMP_NTZ '2016-04-11 00:00:00'"
    ).repartition(5)
    assert_same_rows(
        scoring_set(pre_cutoff_df, profiles, [CUTOFF]).rows, training.rows.drop("label")
    )


def test_skew_handling_preserves_features_and_scans_log_twice(
    spark, training, actions, profiles, monkeypatch, capsys
):
    relevant_df = FeatureAssembler([CUTOFF], Task(), labelled=True).grid.relevant(
        actions
    )
    assert find_heavy_users(relevant_df) == []
    assert {HOT_USER, -3} < set(find_heavy_users(relevant_df, min_rows=50))
    monkeypatch.setattr(
        "buycast.features.assembly.by_user", partial(by_user, min_heavy_rows=50)
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = training_set(
            actions.mapInArrow(count_rows, actions.schema), profiles, [CUTOFF]
        ).rows
        actual_df.explain()
        assert_same_rows(actual_df, training.rows)
    assert rows_read.value == 2 * actions.count()
    assert capsys.readouterr().out.count("Join") == 1


def test_multiple_cutoffs_scan_and_shuffle_each_table_once_after_skew_detection(
    spark, actions, profiles, capsys
):
    cutoff_dates = [CUTOFF - timedelta(days=days) for days in range(6)]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        training_set(actions, profiles, cutoff_dates).rows.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange") == 2
    assert not any(
        operator in plan for operator in ("Expand", "Python", "Cartesian", "NestedLoop")
    )


def test_custom_task_overrides_windows_action_types_and_history(spark, profiles):
    task = Task(
        category=3,
        history_start=date(2015, 6, 1),
        lookback_days=14,
        horizon_days=2,
        action_types=(7, 9),
        purchase_type=9,
        ratio_types=(7,),
        day_windows=(400,),
        item_windows=(),
        hour_windows=(48,),
    )
    action_times = (
        datetime(2016, 4, 10, 5) - timedelta(days=2 * i) for i in range(190)
    )
    actions_df = action_log(
        spark,
        *(action(1, str(action_time), kind=7, cate=3) for action_time in action_times),
        action(1, "2016-04-09 05:10:00", kind=9, cate=3),
        action(1, "2016-04-12 23:59:59", kind=9, cate=3),
        action(2, "2016-03-27 23:59:59", kind=7, cate=3),
    )
    features_df = training_set(actions_df, profiles, [CUTOFF], task).to_columns()
    columns = [
        "user_id",
        "400_day_user_active_days",
        "user_active_days",
        "48_h_user_active_hours",
    ]
    assert collect_sorted(features_df, *columns) == [(1, 191, 159, 1)]
    assert collect_sorted(features_df, "user_action_7_ratio", "label") == [(1 / 158, 1)]


@pytest.mark.parametrize(
    "settings",
    [
        {"purchase_type": 9},
        {"item_windows": (6,)},
        {"horizon_days": 0},
        {"day_windows": (1, 5, 30)},
    ],
)
def test_rejects_invalid_task_settings(settings):
    with pytest.raises(ValueError):
        Task(**settings)


def test_rejects_duplicate_profiles(actions, profiles):
    with pytest.raises(DuplicateKeyError, match="for example 4"):
        training_set(actions, profiles.union(profiles.filter("user_id = 4")), [CUTOFF])


def test_rejects_schema_that_does_not_match_catalogue(training):
    features_df = training.to_columns()
    wrong_type_df = features_df.withColumn("age_0", features_df["age_0"].cast("bigint"))
    reordered_df = features_df.select(*reversed(features_df.columns))
    for df in (
        wrong_type_df,
        reordered_df,
        features_df.drop("user_all_cate_active_last"),
    ):
        with pytest.raises(FeatureMismatchError):
            FeatureSet.from_columns(df, [CUTOFF], Task())


def test_dropping_feature_family_preserves_remaining_columns(training):
    hourly_cols = [
        feature.name for feature in training.features if feature.family == "hour"
    ]
    assert_same_rows(
        training.without("hour").to_columns(), training.to_columns().drop(*hourly_cols)
    )


def test_feature_checks_report_every_feature_for_empty_input(spark, profiles):
    empty = training_set(action_log(spark), profiles, [CUTOFF]).materialized()
    assert (
        collect_sorted(feature_checks.summary(empty), "n_rows", "mean_value")
        == [(0, None)] * 206
    )
    assert (
        collect_sorted(feature_checks.compute_feature_auc(empty), "n_positive", "auc")
        == [(0, None)] * 206
    )
    assert (
        collect_sorted(feature_checks.drift(empty, CUTOFF, CUTOFF), "ks_distance")
        == [(None,)] * 206
    )
    assert feature_checks.find_correlated_pairs(empty).isEmpty()
