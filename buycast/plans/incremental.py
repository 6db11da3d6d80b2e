"""Tables updated incrementally from new actions, without rescanning the historical log."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buycast.features.catalogue import build_cumulative_block
from buycast.functions.columns import to_aliased_columns
from buycast.functions.time import Period, date_literal
from buycast.operators.slices import (
    DATE_COLUMN,
    filter_target_actions,
    with_action_date,
)
from buycast.operators.tallies import (
    ActionAggregator,
    item_moment_exprs,
    item_statistic_exprs,
    type_count_exprs,
)
from buycast.settings import Task
from buycast.sources.scratch import materialize
from buycast.sources.table import VersionedTable

log = logging.getLogger(__name__)


class DailyRollup:
    """Action counts per date, user and category. Late-arriving actions count on their event date."""

    KEYS = (DATE_COLUMN, "user_id", "cate")

    def __init__(self, spark: SparkSession, path: str, task: Task = Task()) -> None:
        self.table = VersionedTable(spark, path, partition_by=DATE_COLUMN)
        self._counts = {"n_actions": "count(*)", **type_count_exprs(task)}

    def merge(self, delivery: DataFrame, delivery_id: str) -> bool:
        """Merge a delivery, rewriting only the affected date partitions. Return whether it was new.

        The merge is idempotent: the ID is committed atomically with the rows, so a replayed
        delivery is counted once, even after a failure at any point.
        """
        merged_ids = self.table.notes().get("deliveries", [])
        if delivery_id in merged_ids:
            log.info("delivery %s is already merged", delivery_id)
            return False
        rollup_df = (
            with_action_date(delivery)
            .dropna(subset=self.KEYS)
            .groupBy(*self.KEYS)
            .agg(
                *to_aliased_columns(**self._counts, last_received_at="max(received_at)")
            )
        )
        affected_dates = []
        if self.table.exists():
            rollup_df = materialize(rollup_df)
            affected_dates = [
                day for (day,) in rollup_df.select(DATE_COLUMN).distinct().collect()
            ]
            sum_exprs = {name: f"sum({name})" for name in self._counts}
            rollup_df = (
                rollup_df.unionByName(self.table.read(affected_dates))
                .groupBy(*self.KEYS)
                .agg(
                    *to_aliased_columns(
                        **sum_exprs, last_received_at="max(last_received_at)"
                    )
                )
            )
        self.table.replace_partitions(
            rollup_df, affected_dates, deliveries=[*merged_ids, delivery_id]
        )
        return True


class CumulativeState:
    """State for the full-history features at a cutoff: one partial aggregate per user and product."""

    def __init__(self, spark: SparkSession, path: str, task: Task = Task()) -> None:
        self._table = VersionedTable(spark, path)
        self._table.require_notes(task=asdict(task))
        self._task = task

    @property
    def cutoff(self) -> date | None:
        """The cutoff of the last committed state."""
        saved_cutoff = self._table.notes().get("cutoff")
        return date.fromisoformat(saved_cutoff) if saved_cutoff else None

    def advance(self, actions: DataFrame, cutoff: date) -> bool:
        """Merge actions from the saved cutoff up to ``cutoff``. Return whether the state advanced."""
        saved_cutoff = self.cutoff
        if saved_cutoff and cutoff <= saved_cutoff:
            log.info("the state is already at %s", saved_cutoff)
            return False
        aggregator = ActionAggregator(self._task, self._task.history(cutoff))
        unprocessed_period = Period(
            max(saved_cutoff or date.min, self._task.history_start), cutoff
        )
        partials_df = aggregator.of_each(
            filter_target_actions(actions, unprocessed_period, self._task)
        )
        if saved_cutoff:
            partials_df = partials_df.unionByName(
                self._table.read(), allowMissingColumns=True
            )
        state_df = aggregator.merge(partials_df, [*self._task.keys, "sku_id"])
        self._table.replace(state_df, cutoff=cutoff, task=asdict(self._task))
        return True

    def features(self) -> DataFrame:
        """Compute the catalogue's cumulative feature block at the saved cutoff."""
        state_df, cutoff = self._table.read(), self.cutoff
        aggregator = ActionAggregator(self._task, self._task.history(cutoff))
        measures = aggregator.measures(date_literal(cutoff)) | item_statistic_exprs(
            self._task
        )
        block = build_cumulative_block(self._task)
        feature_exprs = {block.prefix + name: measures[name] for name in block.measures}
        per_user_df = aggregator.merge(
            state_df, self._task.keys, **item_moment_exprs(self._task)
        )
        return per_user_df.select(
            *self._task.keys, *to_aliased_columns(**feature_exprs)
        )
