"""Ingestion and data quality queries for the raw files and the stored action log."""

from pyspark.sql import DataFrame, SparkSession

from buycast.operators.slices import DATE_COLUMN, filter_by_period
from buycast.plans.ingest import Warehouse
from buycast.queries import shop
from buycast.reports.data_quality import profile_delivery_quality, count_profile_gaps
from buycast.settings import Task
from buycast.sources.action_files import audit_action_lines
from buycast.sources.schemas import ACTION_COLUMNS
from buycast.sources.scratch import output_folder, reusable_folder

TASK = Task()


def _get_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, shop.warehouse_dir(spark))


def action_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines of the monthly action files into a typed log partitioned by action date."""
    fingerprint = shop.fingerprint_tables(spark, data_dir, "action_csv_lines")
    load_result = _get_warehouse(spark).load_actions(
        shop.read_action_lines(spark, data_dir), inputs=fingerprint
    )
    return load_result.rows.drop(DATE_COLUMN)


def action_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each action file's lines by validation status to check a batch before loading it."""
    return audit_action_lines(shop.read_action_lines(spark, data_dir))


def profile_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the GBK-encoded profile files into a table with one row per user."""
    fingerprint = shop.fingerprint_tables(spark, data_dir, "profile_csv_lines")
    return (
        _get_warehouse(spark)
        .load_profiles(shop.read_profile_lines(spark, data_dir), inputs=fingerprint)
        .rows
    )


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the profile files into a copy of the stored profiles, tagging rows by change type."""
    warehouse = Warehouse(spark, output_folder(spark, "merged-profiles"))
    warehouse.profiles.replace(shop.profiles(spark, data_dir))
    return warehouse.upsert_profiles(shop.read_profile_lines(spark, data_dir)).rows


def category_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target category from all action files and save it for feature engineering."""
    lines = shop.read_action_lines(spark, data_dir)
    fingerprint = shop.fingerprint_tables(spark, data_dir, "action_csv_lines")
    return (
        _get_warehouse(spark)
        .load_extract(lines, TASK.category, inputs=fingerprint)
        .rows.drop(DATE_COLUMN)
    )


def category_window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookback window before the training cutoff from the target category's extract."""
    lookback = TASK.lookback(shop.FORECAST_TRAIN_CUTOFF)
    warehouse = Warehouse(spark, reusable_folder(spark, "log-extract"))
    fingerprint = shop.fingerprint_tables(spark, data_dir, "user_actions")
    return warehouse.category_window(
        shop.actions(spark, data_dir), TASK.category, lookback, fingerprint
    )


def all_category_window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action history for all categories up to the training cutoff."""
    history = TASK.history(shop.FORECAST_TRAIN_CUTOFF)
    return filter_by_period(shop.actions(spark, data_dir), history).select(
        *ACTION_COLUMNS
    )


def action_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, unknown action types, duplicates and late-arriving rows per received date."""
    return profile_delivery_quality(shop.actions(spark, data_dir))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per category with no profile or values outside the one-hot encoding."""
    return count_profile_gaps(*shop.read_actions_and_profiles(spark, data_dir))
