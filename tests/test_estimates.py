"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from buycast.queries import (
    diagnostics,
    diagnostics_sql,
    exploration,
    exploration_sql,
    shop,
)
from buycast.reports.sizing import estimate_candidate_counts, find_heavy_hitters
from tests.compare import run_sql
from tests.rows import collect_sorted


@pytest.fixture(params=["messy_shop", "sample_shop"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_candidate_counts_are_within_tolerance_and_action_counts_are_exact(
    spark, data_dir
):
    exact = run_sql(exploration_sql.EXACT_CANDIDATE_COUNTS, data_dir).to_pandas()
    estimates = exploration.approx_candidate_counts(spark, data_dir).toPandas()
    joined = exact.merge(estimates, on=["cate", "cutoff", "lookback_days", "n_actions"])
    assert len(joined) == len(exact) == len(estimates)
    assert (
        (joined.approx_users - joined.n_users).abs()
        <= np.maximum(0.05 * joined.n_users, 2)
    ).all()


def test_estimates_above_sketch_capacity_ignore_row_order_and_duplicates(spark):
    actions_df = spark.range(300_000).selectExpr(
        "id DIV 2 AS user_id",
        "8 AS cate",
        "TIMESTAMP_NTZ '2016-04-06 00:00:00' + id % 5 * INTERVAL 1 DAY AS action_time",
    )
    cutoff = shop.FORECAST_TRAIN_CUTOFF
    estimate, estimate_with_duplicates = (
        estimate_candidate_counts(df, cutoff, cutoff, [5]).first().approx_users
        for df in (actions_df, actions_df.union(actions_df).repartition(3))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(150_000, rel=0.05)


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    exact = run_sql(exploration_sql.EXACT_ROWS_PER_ID, data_dir).to_pandas()
    estimates = exploration.approx_heavy_keys(spark, data_dir).toPandas()
    joined = exact.merge(
        estimates, how="left", on=["key_name", "key_value", "total_rows"]
    )
    frequency = joined.n_rows / joined.total_rows
    is_reported = joined.approx_rows.notna()
    assert is_reported.sum() == len(estimates)
    assert is_reported[frequency >= 0.005].all()
    assert not is_reported[frequency < 0.0025].any()
    error = (joined.approx_rows - joined.n_rows).abs()
    assert (error <= np.ceil(joined.total_rows / 1000))[is_reported].all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids = expr("CASE WHEN id % 200 = 0 THEN -1 WHEN id % 401 = 0 THEN -2 ELSE id END")
    df = spark.range(0, 400_000, numPartitions=100).select(ids.alias("user_id"))
    assert collect_sorted(find_heavy_hitters(df, ["user_id"])) == [
        ("user_id", -1, pytest.approx(2000, abs=400), 400_000)
    ]


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    exact = run_sql(diagnostics_sql.FINITE_VALUES_PER_FEATURE, data_dir).to_pandas()
    estimates = diagnostics.approx_feature_quantiles(spark, data_dir).toPandas()
    assert len(estimates) == 7 * len(exact)
    for row in estimates.merge(exact, how="left").itertuples():
        values = row.sorted_values
        lower_rank, upper_rank = np.searchsorted(
            values, [row.estimate - 1e-9, row.estimate + 1e-9]
        )
        assert row.n_values == len(values)
        assert lower_rank < upper_rank
        assert lower_rank <= (row.pct + 0.5) / 100 * len(values) + 1
        assert upper_rank >= (row.pct - 0.5) / 100 * len(values) - 1
    assert (
        estimates.sort_values("pct")
        .groupby("feature")
        .estimate.is_monotonic_increasing.all()
    )
