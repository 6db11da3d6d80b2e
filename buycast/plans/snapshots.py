"""Persisted feature snapshots, with backfills and repairs for late-arriving actions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buycast.features.blocks import build_daily_snapshots
from buycast.functions.columns import to_aliased_columns
from buycast.functions.time import date_literal
from buycast.operators.slices import deliveries, filter_target_actions
from buycast.operators.tallies import ActionAggregator
from buycast.settings import Task
from buycast.sources.scratch import materialize
from buycast.sources.table import VersionedTable

log = logging.getLogger(__name__)


class DailySnapshots:
    """Stores the output of ``features.blocks.build_daily_snapshots``, partitioned by cutoff."""

    def __init__(self, spark: SparkSession, path: str, task: Task = Task()) -> None:
        self.table = VersionedTable(spark, path, partition_by="cutoff")
        self.table.require_notes(task=asdict(task))
        self._task = task

    def write(self, actions: DataFrame, cutoffs: Sequence[date]) -> None:
        """Compute snapshots for ``cutoffs`` in one pass and overwrite only those partitions."""
        snapshots = build_daily_snapshots(actions, cutoffs, self._task)
        self.table.replace_partitions(snapshots, cutoffs, task=asdict(self._task))

    def backfill(
        self, actions: DataFrame, cutoffs: Sequence[date], cutoffs_per_pass: int = 16
    ) -> list[date]:
        """Write missing snapshots and return their cutoffs. A failure loses at most one pass."""
        existing_partitions = self.table.layers()
        missing = [
            cutoff
            for cutoff in sorted(set(cutoffs))
            if str(cutoff) not in existing_partitions
        ]
        log.info("%d of %d snapshots are missing", len(missing), len(cutoffs))
        for start in range(0, len(missing), cutoffs_per_pass):
            self.write(actions, missing[start : start + cutoffs_per_pass])
        return missing


class RepairableSnapshot:
    """Snapshot of each candidate's action and purchase counts, active days and recency at a cutoff.

    Partial aggregates of the actions received before the cutoff are stored with the snapshot.
    A repair merges all late-arriving actions with them, so it is idempotent and does not
    reprocess earlier actions.
    """

    def __init__(
        self, spark: SparkSession, path: str, cutoff: date, task: Task = Task()
    ) -> None:
        self.table = VersionedTable(spark, f"{path}/features", key=task.keys)
        self._known = VersionedTable(spark, f"{path}/known_at_cutoff")
        self._cutoff = cutoff
        self._task = task
        self._tally = ActionAggregator(task, task.lookback(cutoff))

    def save(self, actions: DataFrame) -> None:
        """Save the snapshot of the actions that were received before the cutoff."""
        on_time_actions, _ = deliveries(actions, [self._cutoff])
        self._known.replace(self._tallies(on_time_actions, is_late=False))
        self.table.replace(
            self._known.read().select(
                *self._task.keys, *to_aliased_columns(**self._features())
            )
        )

    def repair(self, actions: DataFrame) -> DataFrame:
        """Upsert the users with late actions, and return their ``old_`` and ``new_`` values."""
        keys = self._task.keys
        _, late_actions = deliveries(actions, [self._cutoff])
        partial_aggregates = self._known.read().unionByName(
            self._tallies(late_actions, is_late=True)
        )
        change_columns = {
            "change_kind": "if(known_n_actions IS NULL, 'inserted', 'updated')",
            **{f"old_{name}": sql for name, sql in self._features("known_").items()},
            **{f"new_{name}": sql for name, sql in self._features().items()},
        }
        changes = materialize(
            self._tally.merge(
                partial_aggregates,
                keys,
                **self._tally.aggregates("known_", only="NOT is_late"),
            )
            .filter("n_actions > coalesce(known_n_actions, 0)")
            .select(*keys, *to_aliased_columns(**change_columns))
        )
        upsert_columns = {name: f"new_{name}" for name in self._features()}
        self.table.upsert(changes.select(*keys, *to_aliased_columns(**upsert_columns)))
        return changes

    def _tallies(self, actions: DataFrame, is_late: bool) -> DataFrame:
        partial_aggregates = self._tally.of_each(
            filter_target_actions(actions, self._tally.period, self._task)
        )
        return self._tally.merge(partial_aggregates, self._task.keys).withColumn(
            "is_late", lit(is_late)
        )

    def _features(self, prefix: str = "") -> dict[str, str]:
        measures = self._tally.measures(date_literal(self._cutoff), prefix)
        return {
            "actions": measures["n_actions"],
            "buys": measures[self._task.purchase_count_name],
            "active_days": measures["active_days"],
            "active_last": measures["active_last"],
        }
