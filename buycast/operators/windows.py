"""Aggregate each user's actions over time windows relative to one or more cutoffs.

The log is scanned once regardless of the number of windows and cutoffs: each action is exploded
into one row per window that contains it, and those rows are aggregated immediately.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buycast.functions.columns import array_sql, to_aliased_columns
from buycast.functions.time import (
    Period,
    to_datetime,
    date_literal,
    date_range,
    timestamp_literal,
)
from buycast.operators.slices import filter_by_period
from buycast.operators.tallies import (
    ActionAggregator,
    item_moment_exprs,
    item_statistic_exprs,
)
from buycast.settings import Task


@dataclass(frozen=True)
class TimeWindow:
    """A period relative to a cutoff.

    Attributes:
        hours_before: Start, in hours before the cutoff; ``None`` means the start of the history.
        hours_after: End, in hours after the cutoff. Only labels may use data past the cutoff.
        by_item: Whether to compute statistics across products.
        all_categories: Whether to include the user's actions in all categories.
    """

    hours_before: int | None = None
    hours_after: int = 0
    by_item: bool = False
    all_categories: bool = False

    @classmethod
    def last_days(cls, days: int, by_item: bool = False) -> TimeWindow:
        return cls(hours_before=24 * days, by_item=by_item)

    @classmethod
    def next_days(cls, days: int) -> TimeWindow:
        return cls(hours_before=0, hours_after=24 * days)

    def at(self, cutoff: date, task: Task) -> Period:
        end = to_datetime(cutoff) + timedelta(hours=self.hours_after)
        if self.hours_before is None:
            return Period(task.history_start, end)
        return Period(to_datetime(cutoff) - timedelta(hours=self.hours_before), end)

    def holds(self, hour: int) -> bool:
        """Return whether the window can contain the given hour offset from the cutoff."""
        has_started = self.hours_before is None or hour >= -self.hours_before
        return has_started and hour < self.hours_after


class WindowGrid:
    """The cross product of windows and cutoffs. Results identify windows by index in ``window_id``.

    The steps are ``relevant``, ``spread``, ``per_window`` and, for wide format, ``side_by_side``.

    Attributes:
        measures: The SQL expression for each measure, evaluated on the output of ``per_window``.
    """

    def __init__(
        self, windows: Iterable[TimeWindow], cutoffs: Sequence[date], task: Task
    ) -> None:
        if not cutoffs or len(set(cutoffs)) < len(cutoffs):
            raise ValueError("give at least one cutoff, and none twice")
        self.windows = list(dict.fromkeys(windows))
        self.cutoffs = tuple(cutoffs)
        self.task = task
        self._keys = ["cutoff", *task.keys, "window_id"]
        periods = (
            window.at(cutoff, task) for cutoff in cutoffs for window in self.windows
        )
        self._tally = ActionAggregator(task, Period.covering(periods))
        self.measures = {
            **self._tally.measures(),
            **item_statistic_exprs(task),
            "n_skus": "n_skus",
            "product_nums": "nullif(n_skus, 0)",
        }

    def relevant(self, actions: DataFrame) -> DataFrame:
        """Filter to rows the windows need. Non-target rows get a null ``cate`` and ``sku_id``."""
        filtered_df = filter_by_period(actions, self._tally.period).filter(
            "user_id IS NOT NULL"
        )
        if not any(window.all_categories for window in self.windows):
            filtered_df = filtered_df.filter(self.task.is_target)
        target_exprs = (
            f"if({self.task.is_target}, {c}, NULL) AS {c}" for c in ("cate", "sku_id")
        )
        return filtered_df.selectExpr(
            "user_id", "action_time", "action_type", *target_exprs
        )

    def spread(self, filtered_df: DataFrame) -> DataFrame:
        """Explode each action into one partial aggregate per cutoff and window that contains it."""
        epoch_hour = "24 * unix_date(date(action_time)) + hour(action_time)"
        all_category_windows = [
            window for window in self.windows if window.all_categories
        ]
        window_ids = f"if(cate IS NULL, {self._holding(all_category_windows)}, {self._holding(self.windows)})"
        is_full_history = self._is_one_of(
            w for w in self.windows if w.hours_before is None
        )
        is_by_item = self._is_one_of(w for w in self.windows if w.by_item)
        return (
            self._tally.of_each(
                filtered_df.selectExpr("*", f"{epoch_hour} AS epoch_hour")
            )
            .selectExpr(
                "*", f"explode({array_sql(map(date_literal, self.cutoffs))}) AS cutoff"
            )
            .selectExpr("*", "epoch_hour - 24 * unix_date(cutoff) AS hour")
            .selectExpr("*", f"explode({window_ids}) AS window_id")
            .filter(
                f"action_time >= {timestamp_literal(self.task.history_start)} OR NOT {is_full_history}"
            )
            .withColumns(
                {
                    "sku_id": expr(f"if({is_by_item}, sku_id, NULL)"),
                    "cate": expr(
                        f"if({self._is_one_of(all_category_windows)}, NULL, cate)"
                    ),
                }
            )
        )

    def fan_out(self) -> str:
        """Return SQL for the maximum number of rows ``spread`` emits for an action, given its date.

        A recent target-category action is in nearly every window; other actions are in only a few.
        """
        first_day = self._tally.period.first_day
        last_day = self._tally.period.last_day
        days = date_range(first_day, max(first_day, last_day))

        def daily_counts_sql(windows: Iterable[TimeWindow]) -> str:
            periods = [
                w.at(cutoff, self.task) for w in windows for cutoff in self.cutoffs
            ]
            return array_sql(
                sum(p.first_day <= day <= p.last_day for p in periods) for day in days
            )

        all_category_counts = daily_counts_sql(
            window for window in self.windows if window.all_categories
        )
        day_index = f"datediff(date(action_time), {date_literal(first_day)})"
        return f"if(cate IS NULL, {all_category_counts}, {daily_counts_sql(self.windows)})[{day_index}]"

    def per_item(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates by cutoff, user, window and, in ``by_item`` windows, product."""
        return self._tally.merge(partials_df, [*self._keys, "sku_id"])

    def per_window(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per cutoff, user and window with activity."""
        if not any(window.by_item for window in self.windows):
            return self._tally.merge(partials_df, self._keys)
        return self._tally.merge(
            self.per_item(partials_df), self._keys, **item_moment_exprs(self.task)
        )

    def summarise(self, actions: DataFrame) -> DataFrame:
        """Filter, explode and aggregate the action log, returning the output of ``per_window``."""
        return self.per_window(self.spread(self.relevant(actions)))

    def side_by_side(
        self, per_window_df: DataFrame, columns: Mapping[str, tuple[TimeWindow, str]]
    ) -> DataFrame:
        """Pivot to one row per cutoff and user, evaluating each column's SQL on its window's row.

        A column is null if the user has no actions in that window.
        """
        pivot_exprs = {
            name: f"last({sql}) FILTER (WHERE {self._is_one_of([window])})"
            for name, (window, sql) in columns.items()
        }
        return per_window_df.groupBy("cutoff", *self.task.keys).agg(
            *to_aliased_columns(**pivot_exprs)
        )

    def _holding(self, windows: Sequence[TimeWindow]) -> str:
        """Return SQL for the IDs of the ``windows`` containing ``hour``, relative to the cutoff."""
        bounds = {0}.union(*((-(w.hours_before or 0), w.hours_after) for w in windows))
        branches = (
            f"WHEN hour < {bound} "
            f"THEN {array_sql(self.windows.index(w) for w in windows if w.holds(bound - 1))}"
            for bound in sorted(bounds)
        )
        return f"CASE {' '.join(branches)} END"

    def _is_one_of(self, windows: Iterable[TimeWindow]) -> str:
        ids = ", ".join(str(self.windows.index(window)) for window in windows)
        return f"window_id IN ({ids})" if ids else "false"
