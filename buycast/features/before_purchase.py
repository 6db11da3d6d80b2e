"""Point-in-time features computed as of each purchase rather than at a shared cutoff."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from buycast.functions.columns import array_sql, to_aliased_columns
from buycast.functions.time import hours_between
from buycast.operators.ranking import with_running_totals
from buycast.operators.skew import lookup_join
from buycast.settings import Task

WINDOW_HOURS = {"4h": 4, "1d": 24, "5d": 5 * 24, "30d": 30 * 24}


def build_pre_purchase_features(
    actions: DataFrame,
    window_hours: Mapping[str, int] = WINDOW_HOURS,
    task: Task = Task(),
) -> DataFrame:
    """Compute trailing-window action counts and recency features per user and ``purchase_time``.

    Joining purchases to earlier actions would be quadratic in a heavy user's row count. Instead,
    each purchase adds marker rows to the user's timeline at the purchase time and at the start of
    each window. A running total counts the actions before each marker, so a window's count is the
    difference between two totals. Actions at the purchase timestamp are excluded, and timelines
    are built only for buyers.
    """
    valid_df = actions.filter(
        f"{task.is_target} AND user_id IS NOT NULL AND action_time IS NOT NULL"
    )
    buyers_df = valid_df.filter(task.is_purchase).select(*task.keys).distinct()
    timestamp_counts_df = (
        lookup_join(valid_df, buyers_df, task.keys, spread_by="action_time", how="semi")
        .groupBy(*task.keys, "action_time")
        .agg(
            *to_aliased_columns(
                n_actions="count(*)", n_purchases=f"count_if({task.is_purchase})"
            )
        )
    )
    # A null ``hours_back`` identifies the original row, which sorts after markers at the same time.
    offsets_expr = array_sql(["NULL", *sorted({0, *window_hours.values()})])
    timeline_df = timestamp_counts_df.selectExpr(
        "*", f"explode(if(n_purchases > 0, {offsets_expr}, array(NULL))) AS hours_back"
    ).selectExpr(
        "*", "action_time - coalesce(hours_back, 0) * INTERVAL 1 HOUR AS placed_at"
    )
    markers_df = with_running_totals(
        timeline_df,
        order=["placed_at", asc_nulls_last("hours_back")],
        by=task.keys,
        sums={"earlier": "if(hours_back IS NULL, n_actions, 0)"},
        maxima={
            "last_action": "if(hours_back IS NULL, action_time, NULL)",
            "last_buy": "if(hours_back IS NULL AND n_purchases > 0, action_time, NULL)",
        },
    ).filter("hours_back IS NOT NULL")
    count_exprs = {
        f"actions_{name}": f"max(earlier) - max(earlier) FILTER (WHERE hours_back = {hours})"
        for name, hours in window_hours.items()
    }
    return (
        markers_df.withColumnRenamed("action_time", "purchase_time")
        .groupBy(*task.keys, "purchase_time", "n_purchases")
        .agg(
            *to_aliased_columns(
                **count_exprs,
                active_last=hours_between("max(last_action)", "purchase_time"),
                buy_last=hours_between("max(last_buy)", "purchase_time"),
            )
        )
    )
