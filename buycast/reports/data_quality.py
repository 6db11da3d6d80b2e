"""Data quality checks for issues in the stored inputs that affect feature values."""

from pyspark.sql import DataFrame

from buycast.functions.columns import to_aliased_columns
from buycast.operators.profiles import profile_code_sql
from buycast.settings import Task
from buycast.sources.schemas import ACTION_COLUMNS


def profile_delivery_quality(
    actions: DataFrame, late_hours: int = 24, task: Task = Task()
) -> DataFrame:
    """Count nulls, unknown types, and duplicate, late and future-dated rows per received date.

    Among rows that differ only in ``received_at``, all but the earliest are duplicates. Subtracting
    a day's first occurrences from its row count avoids sorting within each group of duplicates.
    """
    known_types = ", ".join(map(str, task.action_types))
    quality_metrics = {
        "n_rows": "count(*)",
        "null_user": "count_if(user_id IS NULL)",
        "null_sku": "count_if(sku_id IS NULL)",
        "null_time": "count_if(action_time IS NULL)",
        "null_type": "count_if(action_type IS NULL)",
        "null_cate": "count_if(cate IS NULL)",
        "unknown_type": f"count_if(action_type NOT IN ({known_types}))",
    }
    timeliness_metrics = {
        "late_rows": f"count_if(received_at - action_time > INTERVAL {late_hours} HOURS)",
        "future_rows": "count_if(action_time > received_at)",
    }
    received_date = to_aliased_columns(received_date="date(received_at)")
    deduplicated_counts = (
        actions.groupBy(*ACTION_COLUMNS)
        .agg(*to_aliased_columns(received_at="min(received_at)"))
        .groupBy(*received_date)
        .agg(*to_aliased_columns(n_originals="count(*)"))
    )
    duplicate_count_expr = "n_rows - coalesce(n_originals, 0) AS repeated_rows"
    return (
        actions.groupBy(*received_date)
        .agg(*to_aliased_columns(**quality_metrics, **timeliness_metrics))
        .join(deduplicated_counts, "received_date", "left")
        .selectExpr(
            "received_date", *quality_metrics, duplicate_count_expr, *timeliness_metrics
        )
    )


def count_profile_gaps(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count active users per category with no profile or values outside the one-hot encoding."""
    profile_flags = profiles.selectExpr(
        "user_id",
        "true AS has_profile",
        f"{profile_code_sql('age')} IS NULL AS has_odd_age",
        f"{profile_code_sql('user_lv_cd')} IS NULL AS has_odd_level",
    )
    return (
        actions.filter("user_id IS NOT NULL AND cate IS NOT NULL")
        .groupBy("cate", "user_id")
        .agg(*to_aliased_columns(n_rows="count(*)"))
        .join(profile_flags, "user_id", "left")
        .groupBy("cate")
        .agg(
            *to_aliased_columns(
                n_users="count(*)",
                no_profile="count_if(has_profile IS NULL)",
                no_profile_rows="sum(if(has_profile, 0, n_rows))",
                odd_age="count_if(has_odd_age)",
                odd_level="count_if(has_odd_level)",
            )
        )
    )
