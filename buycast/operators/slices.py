"""Filter and split the action log by time, category and delivery."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from buycast.functions.time import Period, date_literal, timestamp_literal
from buycast.settings import Task

DATE_COLUMN = "action_date"


def with_action_date(actions: DataFrame) -> DataFrame:
    """Add the date column used to partition saved logs."""
    return actions.withColumn(DATE_COLUMN, expr("date(action_time)"))


def filter_by_period(actions: DataFrame, period: Period) -> DataFrame:
    """Return the actions in ``period``, using partition pruning on a date-partitioned log."""
    if DATE_COLUMN in actions.columns:
        first_day = date_literal(period.first_day)
        last_day = date_literal(period.last_day)
        actions = actions.filter(f"{DATE_COLUMN} BETWEEN {first_day} AND {last_day}")
    return actions.filter(period.holds())


def filter_by_category(actions: DataFrame, category: int) -> DataFrame:
    """Return one category's actions, dropping the now-constant ``cate`` column."""
    return actions.filter(col("cate") == category).drop("cate")


def daily_activity(actions: DataFrame, task: Task, *by: Column | str) -> DataFrame:
    """Return each user's latest purchase and non-purchase action per day, across all categories.

    This is all that the cross-category features need, in far fewer rows than the full log.
    """
    action_type = expr(f"if({task.is_purchase}, action_type, NULL) AS action_type")
    return (
        with_action_date(actions.dropna(subset=["user_id", "action_time"]))
        .groupBy("user_id", DATE_COLUMN, action_type, *by)
        .agg(F.max("action_time").alias("action_time"))
    )


def build_feature_log(extract: DataFrame, activity: DataFrame, task: Task) -> DataFrame:
    """Union the outputs of ``filter_by_category`` and ``daily_activity`` into a compact log.

    The result yields the same features as the full log.
    """
    category_df = extract.withColumn("cate", lit(task.category))
    return category_df.unionByName(activity, allowMissingColumns=True)


def filter_target_actions(actions: DataFrame, period: Period, task: Task) -> DataFrame:
    """Return target-category actions in ``period`` that have a non-null ``user_id``."""
    return filter_by_period(actions, period).filter(
        f"user_id IS NOT NULL AND {task.is_target}"
    )


def filter_target_purchases(
    actions: DataFrame, period: Period, task: Task
) -> DataFrame:
    """Return known users' target-category purchases in ``period``, including repeat purchases."""
    return filter_target_actions(actions, period, task).filter(task.is_purchase)


def deliveries(actions: DataFrame, bounds: Sequence[date]) -> list[DataFrame]:
    """Split the log by ``received_at`` at the given bounds; each row is in exactly one batch."""
    bounds = sorted(bounds)
    conditions = [
        f"received_at < {timestamp_literal(bounds[0])}",
        *(Period(start, end).holds("received_at") for start, end in pairwise(bounds)),
        f"received_at >= {timestamp_literal(bounds[-1])}",
    ]
    return [actions.filter(condition) for condition in conditions]
