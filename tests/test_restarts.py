"""Tests for batch job output reuse, crash recovery and idempotency."""

import logging
from datetime import date

import pytest

from buycast.errors import SettingsMismatchError
from buycast.features.assembly import training_set
from buycast.functions.time import Period, date_range, cutoff_predicate
from buycast.plans.datasets import DatasetStore
from buycast.plans.incremental import CumulativeState, DailyRollup
from buycast.plans.ingest import Warehouse
from buycast.plans.snapshots import DailySnapshots, RepairableSnapshot
from buycast.queries import (
    baseline,
    datasets,
    ingest,
    maintenance,
    maintenance_sql,
    shop,
    streams,
)
from buycast.session import temporary_settings
from buycast.settings import Task
from buycast.sources.scratch import WORKSPACE_CONF_KEY
from buycast.sources.table import VersionedTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import action, action_log, get_file_mtimes, collect_sorted
from tests.stops import SimulatedCrash, stop_before_publishing

CUTOFF = date(2016, 4, 11)


def test_saved_datasets_are_reused_without_reading_action_log(
    spark, actions, profiles, tmp_path
):
    store = DatasetStore(str(tmp_path), "monday's log")
    training, scoring = store.sets(actions, profiles, [CUTOFF], [CUTOFF])
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        store.sets(action_log(spark), profiles, [CUTOFF])[0].rows, training.rows
    )
    assert_same_rows(scoring.rows, training.rows.drop("label"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_ground_truth_is_rebuilt_after_crash_or_task_change(spark, tmp_path):
    actions_df = action_log(
        spark, action(1, "2016-04-11", kind=4), action(2, "2016-04-12", kind=4, cate=4)
    )
    window = (CUTOFF, date(2016, 4, 16))
    store = DatasetStore(str(tmp_path), "monday's log")
    with pytest.raises(SimulatedCrash), stop_before_publishing():
        store.truth(actions_df.union(actions_df), *window)
    assert collect_sorted(store.truth(actions_df, *window)) == [(*window, 1)]
    assert collect_sorted(store.truth(action_log(spark), *window)) == [(*window, 1)]
    other_task_store = DatasetStore(str(tmp_path), "monday's log", Task(category=4))
    assert collect_sorted(other_task_store.truth(actions_df, *window)) == [(*window, 2)]


def test_query_reuses_saved_output_until_source_table_changes(spark, tmp_path):
    def collect_buyers() -> list[tuple]:
        with temporary_settings(spark, {WORKSPACE_CONF_KEY: str(workspace)}):
            return collect_sorted(
                datasets.truth_snapshots(spark, str(tmp_path)), "user_id"
            )

    workspace = tmp_path / "workspace"
    table_path = str(tmp_path / "user_actions.parquet")
    action_log(spark, action(1, "2016-04-05", kind=4)).write.parquet(table_path)
    assert collect_buyers() == [(1,)]
    mtimes_before = get_file_mtimes(workspace)
    assert collect_buyers() == [(1,)]
    assert mtimes_before and get_file_mtimes(workspace) == mtimes_before
    action_log(spark, action(2, "2016-04-05", kind=4)).write.parquet(
        table_path, mode="append"
    )
    assert collect_buyers() == [(1,), (2,)]


def test_category_window_reads_saved_extract_with_partition_pruning(
    spark, tmp_path, capsys
):
    actions_df = action_log(
        spark, action(1, "2016-04-09 23:59:59"), action(2, "2016-04-10")
    )
    warehouse = Warehouse(spark, str(tmp_path))
    last_day = Period.days_before(CUTOFF, 1)
    warehouse.category_window(actions_df, 8, last_day, "first")
    window_df = warehouse.category_window(action_log(spark), 8, last_day, "first")
    assert collect_sorted(window_df, "user_id") == [(2,)]
    window_df.explain()
    assert "PartitionFilters: [isnotnull(action_date" in capsys.readouterr().out
    assert (
        warehouse.category_window(
            actions_df.union(actions_df), 8, last_day, "grown"
        ).count()
        == 2
    )


def test_query_reruns_reuse_or_replace_workspace_outputs(spark, messy_shop, tmp_path):
    def run_queries(*queries) -> list[int]:
        with temporary_settings(spark, {WORKSPACE_CONF_KEY: str(tmp_path)}):
            return [query(spark, messy_shop).count() for query in queries]

    incremental_queries = (
        maintenance.feature_snapshot_backfill,
        streams.stream_category_extract,
    )
    counts = run_queries(*incremental_queries)
    files = sorted(tmp_path.rglob("*.parquet"))
    assert (run_queries(*incremental_queries), sorted(tmp_path.rglob("*.parquet"))) == (
        counts,
        files,
    )

    overwrite_queries = (ingest.category_extract, baseline.submission_export)
    assert run_queries(*overwrite_queries) == run_queries(*overwrite_queries)
    assert len(list(tmp_path.rglob("submission.csv"))) == 1
    (extract_path,) = tmp_path.rglob("extract_8")
    assert len(VersionedTable(spark, str(extract_path)).unused_folders()) == 1


def test_feature_sets_from_saved_extract_match_full_action_log(
    spark, sample_shop, tmp_path
):
    with temporary_settings(spark, {WORKSPACE_CONF_KEY: str(tmp_path)}):
        ingest.category_extract(spark, sample_shop)
        actual_df = datasets.feature_sets_from_extract(spark, sample_shop)
        mtimes_before = get_file_mtimes(tmp_path)
        datasets.feature_sets_from_extract(spark, sample_shop)
        warehouse = Warehouse(spark, shop.warehouse_dir(spark))

    assert get_file_mtimes(tmp_path) == mtimes_before
    assert warehouse.extract(8).unused_folders() == []
    inputs = warehouse.feature_inputs(*shop.raw_file_paths(sample_shop), Task())
    assert not any("action_log" in path for path in inputs.actions.inputFiles())
    expected_df = training_set(
        warehouse.action_log.read(), inputs.profiles, shop.ALL_CUTOFFS
    ).rows
    label_expr = f"if({cutoff_predicate(*shop.TRAIN_CUTOFFS)}, label, NULL) AS label"
    assert_same_rows(
        actual_df, expected_df.selectExpr("cutoff", "user_id", "features", label_expr)
    )


def test_backfill_resumes_with_missing_cutoffs(spark, actions, messy_shop, tmp_path):
    cutoffs = date_range(date(2016, 4, 4), date(2016, 4, 16))
    snapshots = DailySnapshots(spark, str(tmp_path))
    with pytest.raises(SimulatedCrash), stop_before_publishing(after=1):
        snapshots.backfill(actions, cutoffs, cutoffs_per_pass=5)
    assert snapshots.backfill(actions, cutoffs) == list(cutoffs[5:])
    assert snapshots.backfill(actions, cutoffs) == []

    before = snapshots.table.layers()
    snapshots.write(actions, [CUTOFF])
    after = snapshots.table.layers()
    assert [cutoff for cutoff in after if after[cutoff] != before[cutoff]] == [
        str(CUTOFF)
    ]
    assert_matches_sql(
        snapshots.table.read(), maintenance_sql.DAILY_SNAPSHOTS, messy_shop
    )


def test_rollup_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    rollup = DailyRollup(spark, str(tmp_path))
    rollup.merge(
        action_log(spark, action(1, "2016-04-01"), action(1, "2016-04-02")), "first"
    )
    late_df = action_log(
        spark, action(1, "2016-04-02", received="2016-04-09"), action(2, "2016-04-09")
    )
    with pytest.raises(SimulatedCrash), stop_before_publishing():
        rollup.merge(late_df, "second")

    restarted = DailyRollup(spark, str(tmp_path))
    assert [restarted.merge(late_df, "second") for _ in range(2)] == [True, False]
    assert restarted.merge(action_log(spark), "empty")
    assert collect_sorted(
        restarted.table.read(), "action_date", "user_id", "n_actions"
    ) == [
        (date(2016, 4, 1), 1, 1),
        (date(2016, 4, 2), 1, 2),
        (date(2016, 4, 9), 2, 1),
    ]
    assert restarted.table.layers()["2016-04-01"] == [1]


def test_cumulative_state_advances_incrementally(spark, actions, messy_shop, tmp_path):
    first_cutoff = date(2016, 2, 20)
    last_cutoff = date(2016, 4, 16)
    CumulativeState(spark, str(tmp_path)).advance(actions, first_cutoff)
    with pytest.raises(SimulatedCrash), stop_before_publishing():
        CumulativeState(spark, str(tmp_path)).advance(actions, CUTOFF)

    state = CumulativeState(spark, str(tmp_path))
    assert state.cutoff == first_cutoff
    assert not state.advance(actions, first_cutoff)
    assert state.advance(
        actions.filter(Period(first_cutoff, last_cutoff).holds()), last_cutoff
    )
    full_recompute_sql = maintenance_sql.CUMULATIVE_FEATURES_AT_FORECAST
    assert_matches_sql(state.features(), full_recompute_sql, messy_shop)
    with pytest.raises(SettingsMismatchError, match="another task"):
        CumulativeState(spark, str(tmp_path), Task(category=4))


def test_snapshot_repair_is_idempotent_and_matches_full_recompute(
    spark, actions, tmp_path
):
    fresh_snapshot = RepairableSnapshot(spark, str(tmp_path / "fresh"), CUTOFF)
    fresh_snapshot.save(actions.withColumn("received_at", actions.action_time))
    snapshot = RepairableSnapshot(spark, str(tmp_path / "repaired"), CUTOFF)
    snapshot.save(actions)
    for _ in range(2):
        changes_df = snapshot.repair(actions)
        assert (501, "inserted") in collect_sorted(changes_df, "user_id", "change_kind")
        assert_same_rows(snapshot.table.read(), fresh_snapshot.table.read())


def test_candidate_and_purchase_counts_are_logged_per_cutoff(spark, tmp_path, caplog):
    purchase = action(1, "2016-04-08", kind=4)
    action_log(spark, purchase, purchase).write.parquet(
        str(tmp_path / "user_actions.parquet")
    )
    with caplog.at_level(logging.INFO, "buycast"):
        datasets.candidate_users(spark, str(tmp_path))
        datasets.purchase_labels(spark, str(tmp_path))
    assert "cutoff 2016-04-04 has 0 candidates" in caplog.messages
    assert "cutoff 2016-04-09 has 1 candidates" in caplog.messages
    assert "cutoff 2016-04-04 has 2 purchase rows" in caplog.messages
