"""Queries for candidates, labels, and training and scoring datasets."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from buycast.features import assembly
from buycast.features.blocks import build_compact_training_set
from buycast.operators.candidates import (
    buyers,
    candidates,
    build_horizon_labels,
    compute_baseline_scores,
    with_class_weights,
)
from buycast.operators.frames import union_by_name
from buycast.plans.datasets import DatasetStore
from buycast.plans.ingest import Warehouse
from buycast.queries import shop
from buycast.settings import Task
from buycast.sources.event_log import EventLog
from buycast.sources.scratch import materialize, reusable_folder

log = logging.getLogger(__name__)

SITE_EVENTS = EventLog(
    user_column="user_id",
    time_column="ts",
    type_column="event_type",
    vocabulary=("view", "click", "signup", "error", "purchase"),
    purchase="purchase",
)
SITE_EVENTS_CUTOFF = date(2024, 1, 21)


def _log_totals_per_cutoff(
    df: DataFrame, cutoffs: Sequence[date], agg_expr: str, metric_name: str
) -> None:
    totals = dict(df.groupBy("cutoff").agg(expr(agg_expr)).collect())
    for cutoff in cutoffs:
        log.info("cutoff %s has %d %s", cutoff, totals.get(cutoff, 0), metric_name)


def candidate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recently active users for each backtest and forecast cutoff, and log the counts."""
    users = materialize(candidates(shop.actions(spark, data_dir), shop.ALL_CUTOFFS))
    _log_totals_per_cutoff(users, shop.ALL_CUTOFFS, "count(*)", "candidates")
    return users


def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyers within each training cutoff's horizon, and log the purchase counts."""
    users = materialize(buyers(shop.actions(spark, data_dir), shop.TRAIN_CUTOFFS))
    _log_totals_per_cutoff(
        users, shop.TRAIN_CUTOFFS, "sum(n_purchases)", "purchase rows"
    )
    return users.selectExpr("cutoff", "user_id", "1 AS label")


def multi_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the backtest candidates for horizons of 1 to 10 days, and add hours to purchase."""
    return build_horizon_labels(
        shop.actions(spark, data_dir), shop.BACKTEST_CUTOFF, (1, 3, 5, 7, 10)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training cutoff's candidates with their labels and class weights."""
    users = compute_baseline_scores(
        shop.actions(spark, data_dir), shop.TRAIN_CUTOFFS
    ).filter("is_candidate")
    return with_class_weights(users.select("cutoff", "user_id", "label"))


def truth_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases in each evaluation window, persisted once for reuse by backtests."""
    actions = shop.actions(spark, data_dir)
    fingerprint = shop.fingerprint_tables(spark, data_dir, "user_actions")
    store = DatasetStore(reusable_folder(spark, "backtest"), fingerprint)
    window_starts = (
        shop.BACKTEST_TRAIN_CUTOFF,
        shop.BACKTEST_CUTOFF,
        shop.FORECAST_TRAIN_CUTOFF,
    )
    return union_by_name(
        store.truth(actions, start, Task().labels_end(start)) for start in window_starts
    )


def _load_or_build_dataset(
    spark: SparkSession, data_dir: str, **cutoffs: Sequence[date]
) -> DataFrame:
    fingerprint = shop.fingerprint_tables(
        spark, data_dir, "user_actions", "user_profiles"
    )
    store = DatasetStore(reusable_folder(spark, "sets"), fingerprint)
    (dataset,) = store.sets(*shop.read_actions_and_profiles(spark, data_dir), **cutoffs)
    return dataset.rows.drop("cutoff")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or build the persisted forecast training set: an array of 206 features and the label."""
    return _load_or_build_dataset(
        spark, data_dir, training=[shop.FORECAST_TRAIN_CUTOFF]
    )


def scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or build the persisted forecast scoring set: the same features without a label."""
    return _load_or_build_dataset(spark, data_dir, scoring=[shop.FORECAST_CUTOFF])


def feature_sets_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four backtest and forecast datasets from the raw files via the saved extract.

    The scoring sets have a null ``label``.
    """
    warehouse_dir = shop.warehouse_dir(spark)
    inputs = Warehouse(spark, warehouse_dir).feature_inputs(
        *shop.raw_file_paths(data_dir), Task()
    )
    scoring_cutoffs = (shop.BACKTEST_CUTOFF, shop.FORECAST_CUTOFF)
    store = DatasetStore(warehouse_dir, inputs.state)
    datasets = store.sets(
        inputs.actions, inputs.profiles, shop.TRAIN_CUTOFFS, scoring_cutoffs
    )
    return union_by_name((dataset.rows for dataset in datasets), fill_missing=True)


def sliding_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the training sets of four cutoffs to provide more positive examples."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    return assembly.training_set(actions, profiles, shop.STACKED_CUTOFFS).rows


def every_category_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast training set for every target category in a single job."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    cutoffs = [shop.FORECAST_TRAIN_CUTOFF]
    task = Task(category=None)
    return assembly.training_set(actions, profiles, cutoffs, task).rows.drop("cutoff")


def event_log_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compact training set from ``events``, a table with its own schema and event types."""
    events = spark.read.parquet(shop.table_path(data_dir, "events"))
    return build_compact_training_set(events, SITE_EVENTS, SITE_EVENTS_CUTOFF)
