"""Fixed-width partial aggregates of actions that can be merged in any order.

Each action starts as its own partial aggregate. Counts merge by sum and latest timestamps by max,
while active days and hours are bitmasks that merge by OR. Distinct counts therefore stay exact
under map-side aggregation, and the same aggregates serve as state for incremental and streaming
jobs. Features are derived once all merging is done.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from buycast.functions.columns import to_aliased_columns
from buycast.functions.rates import conversion_ratio
from buycast.functions.time import Period, hours_between
from buycast.settings import Task

DAYS_PER_MASK = 64
EPOCH = date(1970, 1, 1)


class _PartialAggregate(NamedTuple):
    of_action: str
    merged_by: str


def type_count_exprs(task: Task) -> dict[str, str]:
    """Return expressions that count raw actions of each configured type, even if it is absent."""
    return {
        f"action_{code}": f"count_if(action_type = {code})"
        for code in task.action_types
    }


def conversion_ratio_exprs(task: Task, prefix: str = "") -> dict[str, str]:
    """Return purchases-per-action expressions for each ratio type, based on the per-type counts."""
    purchase_column = prefix + task.purchase_count_name
    return {
        f"action_{code}_ratio": conversion_ratio(
            purchase_column, f"{prefix}action_{code}"
        )
        for code in task.ratio_types
    }


def item_moment_exprs(task: Task) -> dict[str, str]:
    """Return the aggregates over per-product rows that ``item_statistic_exprs`` depends on.

    Rows with a null ``sku_id`` are ignored.
    """
    counts = {name: name for name in task.count_names}
    counts["action_sum"] = " + ".join(task.count_names)
    moments = {
        "total": "sum({})",
        "squares": "sum(pow({}, 2))",
        "max": "max({})",
        "min": "min({})",
    }
    return {"n_skus": "count(sku_id)"} | {
        f"{name}_{moment}": sql.format(f"if(sku_id IS NULL, NULL, {count})")
        for name, count in counts.items()
        for moment, sql in moments.items()
    }


def item_statistic_exprs(task: Task) -> dict[str, str]:
    """Return expressions for the mean, max, min and sample variance across products.

    They cover each action count and the sum of the counts. The variance is computed from integer
    sums, so unlike ``var_samp`` its floating-point rounding does not depend on row order.
    """
    statistics = {
        "avg": "try_divide({0}_total, n_skus)",
        "max": "{0}_max",
        "min": "{0}_min",
        "var": "try_divide(abs(n_skus * {0}_squares - pow({0}_total, 2)), n_skus * (n_skus - 1D))",
    }
    return {
        f"{name}_{statistic}": sql.format(name)
        for statistic, sql in statistics.items()
        for name in (*task.count_names, "action_sum")
    }


@dataclass(frozen=True)
class ActionAggregator:
    """Builds partial aggregates of actions in ``period``. Longer periods need more day masks."""

    task: Task
    period: Period

    def of_each(self, actions: DataFrame) -> DataFrame:
        """Add the initial partial aggregate columns to each action."""
        init_exprs = (
            f"{spec.of_action} AS {name}" for name, spec in self._parts().items()
        )
        return actions.selectExpr("*", *init_exprs)

    def merge(
        self, partials_df: DataFrame, keys: Sequence[Column | str], **extra_aggs: str
    ) -> DataFrame:
        """Merge partial aggregates by ``keys``, also computing any ``extra_aggs``."""
        return partials_df.groupBy(*keys).agg(
            *to_aliased_columns(**self.aggregates(), **extra_aggs)
        )

    def aggregates(self, prefix: str = "", only: str | None = None) -> dict[str, str]:
        """Return expressions that merge the rows matching ``only``, yielding null if none match."""
        filter_clause = f" FILTER (WHERE {only})" if only else ""
        specs = self._parts().items()
        return {
            prefix + name: f"{spec.merged_by}({name}){filter_clause}"
            for name, spec in specs
        }

    def measures(self, cutoff: str = "cutoff", prefix: str = "") -> dict[str, str]:
        """Return expressions that derive features from the merged aggregates.

        Args:
            cutoff: SQL expression for the reference date used to compute recency in whole hours.
            prefix: Prefix of the aggregate column names.
        """

        def bit_count_sql(*masks: str) -> str:
            counts = (f"coalesce(bit_count({prefix}{mask}), 0L)" for mask in masks)
            return f"nullif({' + '.join(counts)}, 0)"

        passthrough_columns = (
            "n_actions",
            *self.task.count_names,
            "last_action",
            "last_buy",
        )
        cutoff_ts = f"CAST({cutoff} AS TIMESTAMP_NTZ)"
        return {
            **{name: prefix + name for name in passthrough_columns},
            **conversion_ratio_exprs(self.task, prefix),
            "active_hours": bit_count_sql("hour_mask"),
            "active_days": bit_count_sql(
                *(f"day_mask_{n}" for n in self._mask_numbers())
            ),
            "buy_days": bit_count_sql(*(f"buy_mask_{n}" for n in self._mask_numbers())),
            "active_last": hours_between(f"{prefix}last_action", cutoff_ts),
            "buy_last": hours_between(f"{prefix}last_buy", cutoff_ts),
        }

    def _mask_numbers(self) -> range:
        """Return day mask indices, counted from the epoch so column names align across periods."""
        first, last = (
            (day - EPOCH).days // DAYS_PER_MASK
            for day in (self.period.first_day, self.period.last_day)
        )
        return range(first, max(first, last) + 1)

    def _parts(self) -> dict[str, _PartialAggregate]:
        is_purchase = self.task.is_purchase
        specs = {"n_actions": _PartialAggregate("1L", "sum")}
        for code in self.task.action_types:
            specs[f"action_{code}"] = _PartialAggregate(
                f"if(action_type = {code}, 1L, 0L)", "sum"
            )
        specs["last_action"] = _PartialAggregate("action_time", "max")
        specs["last_buy"] = _PartialAggregate(
            f"if({is_purchase}, action_time, NULL)", "max"
        )
        specs["hour_mask"] = _PartialAggregate(
            "shiftleft(1, hour(action_time))", "bit_or"
        )
        day = "unix_date(date(action_time))"
        for n in self._mask_numbers():
            bit = f"if({day} DIV {DAYS_PER_MASK} = {n}, shiftleft(1L, {day} % {DAYS_PER_MASK}), 0L)"
            specs[f"day_mask_{n}"] = _PartialAggregate(bit, "bit_or")
            specs[f"buy_mask_{n}"] = _PartialAggregate(
                f"if({is_purchase}, {bit}, 0L)", "bit_or"
            )
        return specs
