"""More users and actions must increase the partition count, not partition or broadcast sizes."""

from dataclasses import replace
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, when

from buycast.features.assembly import FeatureAssembler, training_set
from buycast.features.blocks import build_daily_snapshots
from buycast.features.catalogue import Feature
from buycast.features.feature_set import FeatureSet
from buycast.operators import ranking
from buycast.operators.skew import by_user
from buycast.plans.scoring import train_and_save
from buycast.queries import datasets, diagnostics, prediction, shop, streams
from buycast.reports.feature_checks import drift, compute_rank_vectors
from buycast.reports.rankings import compute_metrics_by_list_size
from buycast.session import temporary_settings
from buycast.settings import Task, TreeSettings
from buycast.sources.table import VersionedTable
from buycast.streaming.scoring import StreamingScorer
from buycast.streaming.sources import replay
from tests.compare import assert_same_rows
from tests.rows import collect_sorted

N_USERS = 1200
N_RANKED = 1000
N_PROFILES = 200_000
ROWS_PER_TASK = 400


@pytest.fixture(scope="module")
def quiet_shop(spark, tmp_path_factory) -> str:
    """Synthetic data: many profiles, a few of which have two actions and are always candidates."""
    data_dir = str(tmp_path_factory.mktemp("quiet_shop"))
    actions = spark.sql(f"""
        SELECT id AS user_id, id % 11 AS sku_id,
            timestampadd(DAY, step * (1 + id % 30), TIMESTAMP_NTZ '2016-03-19 12:00') action_time,
            if(step = 1 AND id % 7 = 0, 4, 1) AS action_type, 8 AS cate, action_time AS received_at
        FROM range({N_USERS}) LATERAL VIEW explode(array(0, 1)) AS step""")
    profiles = spark.range(N_PROFILES).selectExpr(
        "id AS user_id", "'-1' AS age", "1 AS sex", "int(1 + id % 5) AS user_lv_cd"
    )
    action_lines = [",".join(map(str, row[:5])) for row in actions.collect()]
    files = {
        "action_csv_lines": (
            "line_text",
            ["user_id,sku_id,time,type,cate", *action_lines],
        ),
        "profile_csv_lines": (
            "line_bytes",
            [b"user_id,age,sex,user_lv_cd", b"1,-1,1,2"],
        ),
    }
    actions.write.parquet(shop.table_path(data_dir, "user_actions"))
    profiles.write.parquet(shop.table_path(data_dir, "user_profiles"))
    for name, (column, lines) in files.items():
        data = {
            "file_name": "all.csv",
            "line_no": range(1, len(lines) + 1),
            column: lines,
        }
        pd.DataFrame(data).to_parquet(shop.table_path(data_dir, name))
    return data_dir


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the per-task row limit and configure too few shuffle partitions to meet it."""
    monkeypatch.setattr("buycast.operators.skew.ROWS_PER_TASK", ROWS_PER_TASK)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def assert_partition_sizes_bounded(df: DataFrame) -> None:
    sizes = df.select(spark_partition_id().alias("task")).toPandas().task.value_counts()
    assert sizes.max() <= ROWS_PER_TASK < sizes.sum() / 2


@pytest.mark.parametrize(
    ("query", "n_cutoffs"),
    [
        (datasets.every_category_training_set, 1),
        (prediction.propensity_scores, 1),
        (prediction.recurring_forecast, 3),
        (prediction.saved_model_scores, 3),
        (streams.stream_propensity_scores, 1),
    ],
)
def test_highly_compressed_profiles_are_not_broadcast(
    spark, quiet_shop, query, n_cutoffs
):
    with temporary_settings(spark, {"spark.sql.maxBroadcastTableSize": "12m"}):
        assert len(query(spark, quiet_shop).toArrow()) == n_cutoffs * N_USERS


@pytest.mark.usefixtures("small_tasks")
def test_stream_rescores_only_changed_users_in_bounded_partitions(
    spark, quiet_shop, tmp_path, monkeypatch
):
    actions, profiles = shop.read_actions_and_profiles(spark, quiet_shop)
    model_path = f"{tmp_path}/model"
    cutoff = shop.BACKTEST_CUTOFF
    trees = TreeSettings(n_trees=2)
    model = train_and_save(
        actions, profiles, [shop.BACKTEST_TRAIN_CUTOFF], model_path, trees
    )
    batches = []
    original_upsert = VersionedTable.upsert

    def upsert_spy(table, df):
        batches.append(df.checkpoint())
        original_upsert(table, batches[-1])

    monkeypatch.setattr(VersionedTable, "upsert", upsert_spy)
    monkeypatch.setattr("buycast.streaming.scoring.USER_SLOTS", 3)
    job = StreamingScorer(
        profiles, f"{tmp_path}/job", model_path, cutoff, user_buckets=2
    )
    scores = replay(job, actions, [date(2016, 4, 8)])

    assert_partition_sizes_bounded(batches[0])
    assert collect_sorted(batches[1], "user_id") == [
        (user,) for user in range(19, N_USERS, 30)
    ]
    batch_scores = model.score(training_set(actions, profiles, [cutoff]))
    assert_same_rows(
        scores.select("user_id", "prob"), batch_scores.select("user_id", "prob")
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_user_results_stay_distributed_without_gather(spark):
    def count_by_product(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "sku_id").count()

    log = spark.range(3000).selectExpr(
        "if(id < 10, id, 77L) AS user_id", "id % 1000 AS sku_id"
    )
    counts = by_user(log, count_by_product, min_heavy_rows=50, gather=False)
    assert_partition_sizes_bounded(counts)
    assert_same_rows(counts, count_by_product(log))


class FeaturesBuilt(Exception):
    """Raised to abort a query at its first feature set, with that DataFrame as the argument."""


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "query",
    [
        prediction.sliding_model_scores,
        prediction.every_category_scores,
        datasets.sliding_training_set,
        prediction.rolling_model_backtest,
        datasets.feature_sets_from_extract,
        prediction.probability_calibration,
        prediction.backtest_f11,
        prediction.model_settings_search,
        prediction.boosting_round_curve,
        prediction.f11_gain_interval,
        prediction.feature_block_ablation,
        prediction.model_f11_by_list_size,
        prediction.forecast_submission,
        prediction.score_explanations,
        diagnostics.feature_drift,
        datasets.scoring_set,
        diagnostics.approx_feature_quantiles,
        prediction.feature_importance,
        diagnostics.redundant_feature_pairs,
    ],
)
def test_features_are_built_in_bounded_partitions(
    spark, quiet_shop, query, monkeypatch
):
    def capture_and_abort(_assembler, df):
        raise FeaturesBuilt(df)

    monkeypatch.setattr(FeatureAssembler, "describe", capture_and_abort)
    with pytest.raises(FeaturesBuilt) as exc_info:
        query(spark, quiet_shop)
    assert_partition_sizes_bounded(*exc_info.value.args)


@pytest.mark.usefixtures("small_tasks")
def test_multi_cutoff_snapshots_are_built_in_bounded_partitions(spark, quiet_shop):
    assert_partition_sizes_bounded(
        build_daily_snapshots(shop.actions(spark, quiet_shop), shop.ALL_CUTOFFS)
    )


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("broadcast_bytes", [1000, 1_000_000])
def test_skewed_values_get_exact_ranks_in_bounded_partitions(
    spark, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr("buycast.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("buycast.reports.feature_checks.MAX_COMMON_VALUES", 10)
    features_expr = (
        "array(double(id % 3), id * 7 % 500, if(id % 2 = 0, NULL, id)) AS features"
    )
    users = spark.range(N_USERS, numPartitions=2)
    df = users.selectExpr("DATE '2016-04-09' AS cutoff", "id AS user_id", features_expr)
    features = tuple(
        Feature(name, "double", "day") for name in ("common", "rare", "mixed")
    )
    feature_set = FeatureSet(df, features, (shop.BACKTEST_CUTOFF,), Task())
    ranked = compute_rank_vectors(feature_set.materialized())

    expected = pd.DataFrame([row.features for row in df.collect()]).rank(
        na_option="top"
    )
    actual = [list(ranks) for _, ranks in collect_sorted(ranked, "user_id", "ranks")]
    assert actual == expected.values.tolist()
    assert_partition_sizes_bounded(ranked)


@pytest.mark.parametrize(
    "task", [Task(), Task(category=None), Task(history_start=date(2016, 4, 10))]
)
def test_fan_out_estimate_bounds_exploded_row_count(actions, task):
    def get_estimated_and_actual_counts(task: Task) -> tuple[int, int]:
        grid = FeatureAssembler(shop.ALL_CUTOFFS, task, labelled=True).grid
        relevant_actions = grid.relevant(actions)
        (estimated,) = relevant_actions.selectExpr(f"sum({grid.fan_out()})").first()
        return estimated, grid.spread(relevant_actions).count()

    estimated, actual = get_estimated_and_actual_counts(task)
    assert actual <= estimated < 1.2 * actual
    estimated, actual = get_estimated_and_actual_counts(
        replace(task, hour_windows=(24,))
    )
    assert estimated == actual


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "query",
    [
        prediction.sliding_model_scores,
        prediction.every_category_scores,
        datasets.sliding_training_set,
        prediction.rolling_model_backtest,
        datasets.feature_sets_from_extract,
        prediction.probability_calibration,
        prediction.backtest_f11,
        prediction.model_settings_search,
        prediction.boosting_round_curve,
        prediction.f11_gain_interval,
        prediction.feature_block_ablation,
        prediction.model_f11_by_list_size,
        prediction.forecast_submission,
        prediction.score_explanations,
        diagnostics.feature_drift,
        datasets.scoring_set,
        diagnostics.approx_feature_quantiles,
        prediction.feature_importance,
    ],
)
def test_partition_count_scales_with_window_fan_out(
    spark, quiet_shop, query, monkeypatch
):
    def capture_and_abort(_assembler, counts):
        raise FeaturesBuilt(counts)

    monkeypatch.setattr(FeatureAssembler, "candidates", capture_and_abort)
    with pytest.raises(FeaturesBuilt) as exc_info:
        query(spark, quiet_shop)
    (counts,) = exc_info.value.args
    sizes = (
        counts.select(spark_partition_id().alias("task")).toPandas().task.value_counts()
    )
    assert sizes.mean() <= ROWS_PER_TASK < sizes.sum() / 2


@pytest.fixture
def slices(small_tasks, monkeypatch) -> list[DataFrame]:
    """Capture the range-partitioned DataFrame of each running total computed during the test."""
    captured, original_carried = [], ranking._carried

    def carried_spy(partitioned_df, *args):
        captured.append(partitioned_df)
        return original_carried(partitioned_df, *args)

    monkeypatch.setattr(ranking, "_carried", carried_spy)
    return captured


@pytest.mark.usefixtures("small_tasks")
def test_running_totals_are_exact_in_bounded_partitions(spark):
    df = spark.range(N_RANKED).selectExpr("id", "id % 2 AS team")
    totals = ranking.with_running_totals(df, ["id"], ["team"], sums={"total": "id"})
    expected = [(n, sum(range(n, 0, -2))) for n in range(N_RANKED)]
    assert collect_sorted(totals, "id", "total") == expected
    assert_partition_sizes_bounded(totals.checkpoint())


def assert_partitions_near_target_size(partitioned_df: DataFrame) -> None:
    """Check partition sizes with a tolerance, since range boundaries are sampled."""
    sizes = partitioned_df.select("slice_id").toPandas().slice_id.value_counts()
    assert sizes.max() <= 1.5 * ROWS_PER_TASK < sizes.sum() / 2


@pytest.mark.usefixtures("small_tasks")
def test_metrics_by_list_size_are_computed_in_bounded_partitions(spark):
    scores = spark.range(N_RANKED).selectExpr(
        "id AS user_id",
        "-id AS score",
        "true AS is_candidate",
        "int(id < 700) AS label",
    )
    metrics = compute_metrics_by_list_size(scores).checkpoint()
    expected = [(size, min(size, 700), size == 700) for size in range(1, N_RANKED + 1)]
    assert collect_sorted(metrics, "list_size", "hits", "is_best") == expected
    assert_partition_sizes_bounded(metrics)


def test_high_cardinality_drift_is_computed_in_bounded_partitions(spark, slices):
    cutoffs = shop.FORECAST_TRAIN_CUTOFF, shop.FORECAST_CUTOFF
    df = spark.range(N_RANKED).select(
        when(expr("id % 500 < 250"), cutoffs[0]).otherwise(cutoffs[1]).alias("cutoff"),
        expr("array(double(id)) AS features"),
    )
    features = FeatureSet(df, (Feature("amount", "double", "day"),), cutoffs, Task())
    assert collect_sorted(drift(features, *cutoffs), "feature", "ks_distance") == [
        ("amount", 0.5)
    ]
    assert_partition_sizes_bounded(*slices)
