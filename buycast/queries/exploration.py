"""Exploratory queries on the action log, used to configure and size the prediction task."""

from pyspark.sql import DataFrame, SparkSession

from buycast.queries import shop
from buycast.reports import purchases, sizing
from buycast.settings import Task

TASK = Task()
DAILY_CUTOFFS = (shop.FIRST_FULL_CUTOFF, shop.FORECAST_CUTOFF)


def candidate_lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candidate count and coverage of future buyers for each lookback window."""
    actions = shop.actions(spark, data_dir)
    return purchases.compute_lookback_coverage(
        actions, shop.BACKTEST_CUTOFF, (1, *TASK.day_windows)
    )


def label_balance_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily candidates, buyers and class weights, to spot periods that distort training."""
    return purchases.compute_label_balance(
        shop.actions(spark, data_dir), *DAILY_CUTOFFS
    )


def purchase_rate_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase rates by age, sex and level, to decide which profile fields to keep."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    return purchases.compute_purchase_rate_by_profile(
        actions, profiles, shop.FORECAST_TRAIN_CUTOFF
    )


def purchase_rate_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase rates by days since last activity, for previous buyers and other users."""
    return purchases.compute_purchase_rate_by_recency(
        shop.actions(spark, data_dir), *DAILY_CUTOFFS
    )


def sku_conversion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action-to-purchase conversion ratios for each product."""
    history = TASK.history(shop.FORECAST_TRAIN_CUTOFF)
    return purchases.compute_product_conversion(shop.actions(spark, data_dir), history)


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to purchase per category, to choose feature windows and the label horizon."""
    history = TASK.history(shop.FORECAST_CUTOFF)
    return purchases.compute_time_to_purchase(shop.actions(spark, data_dir), history)


def approx_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate counts per category and daily cutoff for 5- and 30-day lookbacks."""
    return sizing.estimate_candidate_counts(
        shop.actions(spark, data_dir), *DAILY_CUTOFFS, (5, 30)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter users and products that skew counts and statistics."""
    return sizing.find_heavy_hitters(
        shop.actions(spark, data_dir), ("user_id", "sku_id")
    )
