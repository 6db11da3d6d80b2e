"""Table maintenance queries: backfills, incremental updates and late-arriving data repairs."""

from pyspark.sql import DataFrame, SparkSession

from buycast.functions.time import date_range
from buycast.operators.slices import deliveries
from buycast.plans.incremental import CumulativeState, DailyRollup
from buycast.plans.snapshots import DailySnapshots, RepairableSnapshot
from buycast.queries import shop


def feature_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily snapshots up to the backtest cutoff, then resume up to the forecast cutoff."""
    actions = shop.actions(spark, data_dir)
    job_dir = shop.resumable_job_dir(spark, data_dir, "snapshots")
    snapshots = DailySnapshots(spark, job_dir)
    for last_cutoff in (shop.BACKTEST_CUTOFF, shop.FORECAST_CUTOFF):
        snapshots.backfill(actions, date_range(shop.BACKTEST_TRAIN_CUTOFF, last_cutoff))
    return snapshots.table.read()


def daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches into daily counts per user and category, then replay the second batch."""
    bounds = (shop.FORECAST_TRAIN_CUTOFF, shop.FORECAST_CUTOFF)
    batches = deliveries(shop.actions(spark, data_dir), bounds)
    job_dir = shop.resumable_job_dir(spark, data_dir, "rollup")
    rollup = DailyRollup(spark, job_dir)
    for batch_index in (0, 1, 2, 1):
        rollup.merge(batches[batch_index], f"delivery-{batch_index}")
    return rollup.table.read()


def cumulative_features_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative features at the forecast cutoff incrementally from saved state."""
    actions = shop.actions(spark, data_dir)
    job_dir = shop.resumable_job_dir(spark, data_dir, "cumulative-state")
    state = CumulativeState(spark, job_dir)
    for cutoff in shop.ALL_CUTOFFS:
        state.advance(actions, cutoff)
    return state.features()


def late_row_snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a snapshot with actions received after its cutoff and return the changed users."""
    actions = shop.actions(spark, data_dir)
    job_dir = shop.resumable_job_dir(spark, data_dir, "snapshot")
    snapshot = RepairableSnapshot(spark, job_dir, shop.FORECAST_TRAIN_CUTOFF)
    snapshot.save(actions)
    return snapshot.repair(actions)
