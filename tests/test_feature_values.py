"""Tests of features, labels and F11 against hand-computed values for a small action log."""

from datetime import date
from math import inf

import pytest

from buycast.features.assembly import training_set
from buycast.models.fitting import ClassBalance
from buycast.operators.frames import create_small_dataframe
from buycast.operators.slices import filter_target_purchases
from buycast.settings import Task
from buycast.sources import schemas
from tests.rows import action, action_log, collect_sorted

CUTOFF = date(2016, 4, 11)

ACTIONS = [
    action(1, "2016-01-31 23:59:59", kind=1),
    action(1, "2016-02-01 00:00:00", kind=1),
    action(1, "2016-04-06 00:00:00", kind=2),
    action(1, "2016-04-09 12:30:00", kind=4),
    action(1, "2016-04-10 19:59:59", kind=6, sku=11),
    action(1, "2016-04-10 20:00:00", kind=1, sku=11),
    action(1, "2016-04-10 20:00:00", kind=1, sku=11),
    action(1, "2016-04-11 00:00:00", kind=4, sku=11),
    action(1, "2016-04-12 09:00:00", kind=4),
    action(2, "2016-04-08 10:00:00", kind=3),
    action(2, "2016-04-08 11:00:00", kind=5),
    action(2, "2016-04-10 23:30:00", kind=4, sku=90, cate=4),
    action(2, "2016-04-16 00:00:00", kind=4),
    action(3, "2016-03-11 23:59:59", kind=1, sku=12),
    action(3, "2016-04-15 23:59:59", kind=4, sku=12),
    action(4, "2016-03-12 00:00:00", kind=6, sku=12),
    action(5, "2016-04-10 08:00:00", kind=1, sku=90, cate=4),
]
PROFILES = [
    (1, "26-35岁", 0, 5),
    (2, None, None, 1),
    (3, "-1", 1, 2),
    (5, "56岁以上", 2, 3),
]

EXPECTED = {
    "user_id": (1, 2, 4),
    "label": (1, 0, 0),
    "4_h_user_action_1": (2, None, None),
    "4_h_user_action_6": (0, None, None),
    "4_h_user_active_hours": (1, None, None),
    "8_h_user_active_hours": (2, None, None),
    "1_day_user_active_hours": (2, None, None),
    "1_day_user_product_nums": (1, None, None),
    "3_day_user_action_4": (1, 0, None),
    "3_day_user_active_days": (2, 1, None),
    "3_day_user_buy_days": (1, None, None),
    "5_day_user_action_2": (1, 0, None),
    "5_day_user_action_sum_avg": (2.5, 2.0, None),
    "5_day_user_action_sum_var": (0.5, None, None),
    "5_day_user_action_1_min": (0, 0, None),
    "5_day_user_action_1_max": (2, 0, None),
    "30_day_user_action_1": (2, 0, 0),
    "30_day_user_action_6": (1, 0, 1),
    "age_3": (1, 0, None),
    "user_lv_cd_1": (0, 1, None),
    "user_action_1": (3, 0, 0),
    "user_action_1_ratio": (1 / 3, None, None),
    "user_action_5_ratio": (inf, 0.0, None),
    "user_action_1_avg": (1.5, 0.0, 0.0),
    "user_action_sum_var": (0.0, None, None),
    "user_active_days": (4, 1, 1),
    "user_buy_days": (1, None, None),
    "user_active_last": (4, 61, 720),
    "user_buy_last": (35, None, None),
    "user_all_cate_active_days": (4, 2, 1),
    "user_all_cate_buy_days": (1, 1, None),
    "user_all_cate_active_last": (4, 0, 720),
}


@pytest.fixture(scope="module")
def training(spark):
    profiles = create_small_dataframe(spark, PROFILES, schemas.PROFILES)
    return training_set(action_log(spark, *ACTIONS), profiles, [CUTOFF]).materialized()


@pytest.fixture(scope="module")
def candidates(training):
    return training.to_columns().orderBy("user_id").collect()


@pytest.fixture(scope="module")
def truth(spark):
    return filter_target_purchases(
        action_log(spark, *ACTIONS), Task().horizon(CUTOFF), Task()
    )


@pytest.fixture(scope="module")
def scores(spark):
    return create_small_dataframe(
        spark, [(4, 0.4), (1, 0.9), (2, 0.4)], "user_id bigint, prob double"
    )


@pytest.mark.parametrize("column", EXPECTED)
def test_column_matches_hand_computed_values(candidates, column):
    assert tuple(row[column] for row in candidates) == EXPECTED[column]


def test_positive_class_weight_can_be_below_one(training):
    assert ClassBalance.of(training.rows).positive_weight == 0.125


def test_ground_truth_includes_duplicate_and_non_candidate_buyers(truth):
    assert collect_sorted(truth, "user_id") == [(1,), (1,), (3,)]
