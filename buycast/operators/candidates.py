"""Candidate selection and purchase labels for each cutoff."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from buycast.functions.columns import inline_rows, to_aliased_columns
from buycast.functions.time import (
    Period,
    date_literal,
    hours_between,
    cutoff_predicate,
    timestamp_literal,
)
from buycast.operators.slices import filter_target_actions, filter_target_purchases
from buycast.settings import Task

RECENT_DAYS = 5

# Ratio of total negative weight to total positive weight after class weighting.
NEGATIVES_PER_POSITIVE = 16


def aggregate_per_cutoff(
    df: DataFrame,
    cutoffs: Sequence[date],
    task: Task,
    build_aggregates: Callable[[date], Mapping[str, str]],
) -> DataFrame:
    """Return one row per user and cutoff, computing all cutoffs in a single aggregation."""
    cutoff_aggregates = inline_rows(
        {"cutoff": date_literal(c), **build_aggregates(c)} for c in cutoffs
    )
    column_names = build_aggregates(cutoffs[0])
    return (
        df.groupBy(*task.keys)
        .agg(cutoff_aggregates)
        .select("cutoff", *task.keys, *column_names)
    )


def is_candidate(cutoff: date, task: Task) -> str:
    """Return a SQL aggregate over a user's target-category rows: true if any is in the lookback."""
    return f"bool_or({task.lookback(cutoff).holds()})"


def label(cutoff: date, task: Task) -> str:
    """Return a SQL aggregate over a user's target-category rows: 1 for a buyer, otherwise 0."""
    return f"max(if({task.is_purchase} AND {task.horizon(cutoff).holds()}, 1, 0))"


def candidates(
    actions: DataFrame, cutoffs: Sequence[date], task: Task = Task()
) -> DataFrame:
    """Return the users with any target-category action in each cutoff's lookback window."""
    target_actions = filter_target_actions(
        actions, Period.covering(map(task.lookback, cutoffs)), task
    )
    users = aggregate_per_cutoff(
        target_actions, cutoffs, task, lambda c: {"is_candidate": is_candidate(c, task)}
    )
    return users.filter("is_candidate").drop("is_candidate")


def buyers(
    actions: DataFrame, cutoffs: Sequence[date], task: Task = Task()
) -> DataFrame:
    """Return each cutoff's buyers, including non-candidates, with ``n_purchases`` in the horizon."""
    matching_cutoffs_sql = (
        f"sequence(date(action_time) - {task.horizon_days - 1}, date(action_time))"
    )
    return (
        filter_target_purchases(
            actions, Period.covering(map(task.horizon, cutoffs)), task
        )
        .selectExpr(*task.keys, f"explode({matching_cutoffs_sql}) AS cutoff")
        .filter(cutoff_predicate(*cutoffs))
        .groupBy("cutoff", *task.keys)
        .agg(*to_aliased_columns(n_purchases="count(*)"))
    )


def compute_baseline_scores(
    actions: DataFrame,
    cutoffs: Sequence[date],
    task: Task = Task(),
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return each cutoff's candidates and buyers, with ``is_candidate``, ``score`` and ``label``.

    The score is the activity baseline that models are compared against: the user's number of
    target-category actions in the ``recent_days`` before the cutoff.
    """

    def build_aggregates(cutoff: date) -> dict[str, str]:
        return {
            "is_candidate": is_candidate(cutoff, task),
            "score": f"count_if({Period.days_before(cutoff, recent_days).holds()})",
            "label": label(cutoff, task),
        }

    earliest_window = Period.days_before(
        min(cutoffs), max(task.lookback_days, recent_days)
    )
    target_actions = filter_target_actions(
        actions, Period(earliest_window.start, task.labels_end(max(cutoffs))), task
    )
    return aggregate_per_cutoff(target_actions, cutoffs, task, build_aggregates).filter(
        "is_candidate OR label = 1"
    )


def build_daily_candidates(
    actions: DataFrame, first: date, last: date, task: Task = Task()
) -> DataFrame:
    """Build the candidates for every daily cutoff from ``first`` to ``last``, inclusive.

    Each row has ``idle_days`` (days since the last action), ``bought_before`` (any earlier purchase
    in the history window) and ``label``. Each active day expands to the cutoffs up to the user's
    next active day, so every (user, cutoff) pair is produced exactly once and the window functions
    process at most one row per user and day.
    """
    start = min(task.history_start, task.lookback(first).first_day)
    active_days = (
        filter_target_actions(actions, Period(start, task.labels_end(last)), task)
        .groupBy(*task.keys, *to_aliased_columns(day="date(action_time)"))
        .agg(*to_aliased_columns(bought=f"count_if({task.is_purchase}) > 0"))
    )
    window_spec = f"PARTITION BY {', '.join(task.keys)} ORDER BY day"
    cutoff_ranges = active_days.select(
        "*",
        *to_aliased_columns(
            first_cutoff=f"greatest(day + 1, {date_literal(first)})",
            last_cutoff=f"least(lead(day) OVER ({window_spec}), day + {task.lookback_days}, "
            f"{date_literal(last)})",
            bought_before=f"bool_or(bought AND day >= {date_literal(task.history_start)}) "
            f"OVER ({window_spec})",
            next_buy=f"lead(if(bought, day, NULL)) IGNORE NULLS OVER ({window_spec})",
        ),
    )
    return (
        cutoff_ranges.filter("first_cutoff <= last_cutoff")
        .withColumn("cutoff", expr("explode(sequence(first_cutoff, last_cutoff))"))
        .selectExpr(
            "cutoff",
            *task.keys,
            "datediff(cutoff, day) AS idle_days",
            "bought_before",
            f"if(next_buy < cutoff + {task.horizon_days}, 1, 0) AS label",
        )
    )


def build_horizon_labels(
    actions: DataFrame, cutoff: date, horizons: Sequence[int], task: Task = Task()
) -> DataFrame:
    """Build each candidate's ``label_<days>`` per horizon, and ``hours_to_buy``.

    ``hours_to_buy`` is null if there is no purchase within the longest horizon.
    """
    longest_horizon = Period.days_from(cutoff, max(horizons))
    first_purchase_sql = (
        f"min(if({task.is_purchase} AND {longest_horizon.holds()}, action_time, NULL))"
    )
    hours_to_buy_sql = hours_between(timestamp_literal(cutoff), first_purchase_sql)
    return (
        filter_target_actions(
            actions, Period.covering([task.lookback(cutoff), longest_horizon]), task
        )
        .groupBy(*task.keys)
        .agg(
            *to_aliased_columns(
                is_candidate=is_candidate(cutoff, task), hours_to_buy=hours_to_buy_sql
            )
        )
        .filter("is_candidate")
        .selectExpr(
            *task.keys,
            *(
                f"if(hours_to_buy < {24 * days}, 1, 0) AS label_{days}"
                for days in horizons
            ),
            "hours_to_buy",
        )
    )


def positive_weight(
    n_negative: str = "n_negative", n_positive: str = "n_positive"
) -> str:
    """Return SQL for the positive class weight (negatives have weight 1); null if no positives."""
    return f"try_divide({n_negative} / {NEGATIVES_PER_POSITIVE}, {n_positive})"


def with_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Add ``class_size`` and ``weight`` columns, computed per ``cutoff``."""
    class_counts = labelled_df.groupBy("cutoff").agg(
        *to_aliased_columns(
            n_positive="count_if(label = 1)", n_negative="count_if(label = 0)"
        )
    )
    return labelled_df.join(broadcast(class_counts), "cutoff").selectExpr(
        *labelled_df.columns,
        "if(label = 1, n_positive, n_negative) AS class_size",
        f"if(label = 1, {positive_weight()}, 1D) AS weight",
    )
