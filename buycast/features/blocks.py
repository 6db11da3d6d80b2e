"""Standalone feature groups, computed for all active users without building a full training set."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buycast.features.catalogue import DAY_MEASURES, RECENCY_MEASURES, FeatureBlock
from buycast.functions.columns import array_sql, to_aliased_columns, select_expressions
from buycast.functions.time import Period, hours_between, timestamp_literal
from buycast.operators.skew import by_user
from buycast.operators.slices import filter_target_actions
from buycast.operators.tallies import item_statistic_exprs, type_count_exprs
from buycast.operators.windows import TimeWindow, WindowGrid
from buycast.settings import Task
from buycast.sources.event_log import EventLog


def build_block_features(
    actions: DataFrame, block: FeatureBlock, cutoff: date, task: Task = Task()
) -> DataFrame:
    """Compute one catalogue block as named feature columns for each user active in its window."""
    grid = WindowGrid([block.window], [cutoff], task)
    columns = {block.prefix + name: grid.measures[name] for name in block.measures}
    return grid.summarise(actions).select(*task.keys, *to_aliased_columns(**columns))


def day_windows(actions: DataFrame, cutoff: date, task: Task = Task()) -> DataFrame:
    """Count actions by type, active days and purchase days per user and trailing day window."""
    windows = {days: TimeWindow.last_days(days) for days in task.day_windows}
    measures = [*task.count_names, *DAY_MEASURES]
    return _aggregate_by_window(actions, cutoff, task, "window_days", windows, measures)


def hour_windows(actions: DataFrame, cutoff: date, task: Task = Task()) -> DataFrame:
    """Count actions by type and active hours per user and trailing hour window."""
    windows = {hours: TimeWindow(hours_before=hours) for hours in task.hour_windows}
    measures = [*task.count_names, "active_hours"]
    return _aggregate_by_window(
        actions, cutoff, task, "window_hours", windows, measures
    )


def item_windows(actions: DataFrame, cutoff: date, task: Task = Task()) -> DataFrame:
    """Compute statistics of per-product action counts for each user and item window."""
    windows = {
        days: TimeWindow.last_days(days, by_item=True) for days in task.item_windows
    }
    measures = ["n_skus", *item_statistic_exprs(task)]
    item_actions_df = actions.filter("sku_id IS NOT NULL")
    return _aggregate_by_window(
        item_actions_df, cutoff, task, "window_days", windows, measures
    )


def _aggregate_by_window(
    actions: DataFrame,
    cutoff: date,
    task: Task,
    length_column: str,
    windows: dict[int, TimeWindow],
    measures: Sequence[str],
) -> DataFrame:
    grid = WindowGrid(windows.values(), [cutoff], task)
    columns = {
        length_column: f"{array_sql(windows)}[window_id]",
        **select_expressions(grid.measures, measures),
    }
    return grid.summarise(actions).select(*task.keys, *to_aliased_columns(**columns))


def count_item_actions(
    actions: DataFrame, period: Period, task: Task = Task()
) -> DataFrame:
    """Count actions by type per user and product, with a total across the declared types."""
    return (
        filter_target_actions(actions, period, task)
        .filter("sku_id IS NOT NULL")
        .groupBy(*task.keys, "sku_id")
        .agg(*to_aliased_columns(**type_count_exprs(task)))
        .selectExpr("*", f"{' + '.join(task.count_names)} AS action_sum")
    )


def get_latest_actions(
    actions: DataFrame, cutoff: date, task: Task = Task()
) -> DataFrame:
    """Return each user's latest ``action`` and ``purchase`` in the history, with its age in hours.

    Timestamp ties are broken by ascending ``sku_id``, then ``action_type``, with nulls last.
    """
    kind_expr = (
        f"explode(if({task.is_purchase}, array('action', 'purchase'), array('action')))"
    )
    latest_expr = f"""min(struct(
        {timestamp_literal(cutoff)} - action_time, sku_id IS NULL, sku_id, action_type IS NULL,
        action_type, action_time))"""
    return (
        filter_target_actions(actions, task.history(cutoff), task)
        .withColumn("kind", expr(kind_expr))
        .groupBy(*task.keys, "kind")
        .agg(*to_aliased_columns(latest=latest_expr))
        .selectExpr(
            *task.keys,
            "kind",
            "latest.action_time",
            "latest.sku_id",
            "latest.action_type",
            f"{hours_between('latest.action_time', timestamp_literal(cutoff))} AS hours_ago",
        )
    )


def build_daily_snapshots(
    actions: DataFrame, cutoffs: Sequence[date], task: Task = Task()
) -> DataFrame:
    """Compute each candidate's lookback action and day counts, and recency over the history."""
    lookback = TimeWindow.last_days(task.lookback_days)
    history = TimeWindow()
    grid = WindowGrid([lookback, history], cutoffs, task)
    columns = {
        name: (lookback, grid.measures[name])
        for name in (*task.count_names, *DAY_MEASURES)
    }
    columns |= {name: (history, grid.measures[name]) for name in RECENCY_MEASURES}

    def build_snapshot(df: DataFrame) -> DataFrame:
        return grid.side_by_side(grid.per_window(grid.spread(df)), columns)

    snapshots_df = by_user(
        grid.relevant(actions), build_snapshot, row_weight=len(cutoffs)
    )
    return snapshots_df.filter("active_days > 0")


def build_compact_training_set(
    events: DataFrame,
    layout: EventLog,
    cutoff: date,
    recent_days: int = 7,
    base_task: Task = Task(),
) -> DataFrame:
    """Build a compact labelled training set from any event table.

    Each candidate has ``n_<type>`` counts, active days and purchase days over the last
    ``recent_days`` (null if inactive), the hours since their last event, and a label.
    """
    task = layout.task(base_task)
    recent = TimeWindow.last_days(recent_days)
    lookback = TimeWindow.last_days(task.lookback_days)
    horizon = TimeWindow.next_days(task.horizon_days)
    grid = WindowGrid([recent, lookback, horizon], [cutoff], task)
    columns = {
        **{
            f"n_{event_type}": (recent, name)
            for event_type, name in zip(layout.vocabulary, task.count_names)
        },
        **{name: (recent, grid.measures[name]) for name in DAY_MEASURES},
        "active_last": (lookback, grid.measures["active_last"]),
        "label": (horizon, f"if({task.purchase_count_name} > 0, 1, 0)"),
    }
    features_df = grid.side_by_side(grid.summarise(layout.as_actions(events)), columns)
    return (
        features_df.filter("active_last IS NOT NULL")
        .fillna({"label": 0})
        .drop("cutoff")
    )
