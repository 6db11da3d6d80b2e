"""Queries for individual feature groups at the forecast's training cutoff."""

from pyspark.sql import DataFrame, SparkSession

from buycast.features import blocks
from buycast.features.before_purchase import build_pre_purchase_features
from buycast.features.catalogue import (
    build_all_category_block,
    build_cumulative_block,
    build_last_day_block,
)
from buycast.operators.profiles import one_hot_encode_profiles
from buycast.queries import shop
from buycast.settings import Task

TASK = Task()
CUTOFF = shop.FORECAST_TRAIN_CUTOFF


def profile_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode age band, sex and membership level."""
    return one_hot_encode_profiles(shop.profiles(spark, data_dir))


def cumulative_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-history action and day counts, conversion ratios, recency and product stats."""
    return blocks.build_block_features(
        shop.actions(spark, data_dir), build_cumulative_block(TASK), CUTOFF
    )


def all_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-history active days, purchase days and recency across all categories."""
    return blocks.build_block_features(
        shop.actions(spark, data_dir), build_all_category_block(), CUTOFF
    )


def last_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by type, active hours and distinct products on the last day."""
    return blocks.build_block_features(
        shop.actions(spark, data_dir), build_last_day_block(TASK), CUTOFF
    )


def day_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by type, active days and purchase days over trailing 2- to 30-day windows."""
    return blocks.day_windows(shop.actions(spark, data_dir), CUTOFF)


def hour_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by type and active hours over the last 4, 8 and 16 hours."""
    return blocks.hour_windows(shop.actions(spark, data_dir), CUTOFF)


def item_statistics_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of each user's per-product action counts over the last 5 and 30 days."""
    return blocks.item_windows(shop.actions(spark, data_dir), CUTOFF)


def user_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by type for each user and product over the full history."""
    return blocks.count_item_actions(
        shop.actions(spark, data_dir), TASK.history(CUTOFF)
    )


def latest_action_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest action and latest purchase, with their recency in hours."""
    return blocks.get_latest_actions(shop.actions(spark, data_dir), CUTOFF)


def features_before_each_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time trailing counts and recency features for each purchase."""
    return build_pre_purchase_features(shop.actions(spark, data_dir))
