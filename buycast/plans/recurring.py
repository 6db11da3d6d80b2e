"""Recurring forecast pipeline: ingest batches, publish submissions, and track actual outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from buycast.functions.columns import to_aliased_columns
from buycast.functions.time import timestamp_literal
from buycast.operators.candidates import buyers
from buycast.operators.ranking import with_ranks
from buycast.operators.slices import (
    DATE_COLUMN,
    filter_by_category,
    daily_activity,
    build_feature_log,
    filter_target_actions,
    with_action_date,
)
from buycast.plans.forecast import Forecast
from buycast.session import run_concurrently
from buycast.settings import (
    FORECAST_LIST_SIZE,
    FORECAST_TREE_SETTINGS,
    Task,
    TreeSettings,
)
from buycast.sources.scratch import materialize
from buycast.sources.submission import write_submission
from buycast.sources.table import VersionedTable, pin_settings


class RecurringForecast:
    """Maintains an action log under ``output``, runs forecasts on it, and records actual buyers.

    Every step is idempotent and can be retried after a failure at any point without double counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        list_size: int = FORECAST_LIST_SIZE,
        trees: TreeSettings = FORECAST_TREE_SETTINGS,
        task: Task = Task(),
    ) -> None:
        task.require_one_category()
        pin_settings(spark, output, task=asdict(task))
        self._spark, self._output = spark, output
        self._list_size = list_size
        self._trees = trees
        self._task = task
        self.log = VersionedTable(spark, f"{output}/action_log", DATE_COLUMN)
        self.extract = VersionedTable(spark, f"{output}/extract", DATE_COLUMN)
        self._activity = VersionedTable(spark, f"{output}/daily_activity", DATE_COLUMN)
        self._scores = VersionedTable(spark, f"{output}/scores", "cutoff")
        self._buyers = VersionedTable(spark, f"{output}/buyers", "cutoff")

    def receive(self, delivery: DataFrame, delivery_id: str) -> None:
        """Ingest a batch of actions and refresh the outcomes of the affected forecasts."""
        # Cutoffs fall at midnight, so the received date determines which forecasts may use a row.
        received_columns = to_aliased_columns(
            received_at="CAST(date(received_at) AS TIMESTAMP_NTZ)"
        )
        appends = (
            (self.log, with_action_date(delivery)),
            (
                self.extract,
                with_action_date(filter_by_category(delivery, self._task.category)),
            ),
            (self._activity, daily_activity(delivery, self._task, *received_columns)),
        )
        run_concurrently(
            self._spark,
            *(
                partial(_append_delivery_idempotently, *pair, delivery_id)
                for pair in appends
            ),
        )
        if published_cutoffs := self._published():
            affected_cutoffs = (
                buyers(delivery, published_cutoffs, self._task)
                .select("cutoff")
                .distinct()
            )
            self._record_buyers([cutoff for (cutoff,) in affected_cutoffs.collect()])

    def run(self, profiles: DataFrame, cutoff: date) -> None:
        """Train one horizon before ``cutoff``, and write ``<output>/submissions/<cutoff>.csv``.

        Only actions received before the cutoff are used. Scores that are already saved stand.
        """
        if cutoff not in self._published():
            self._scores.replace_partitions(self._ranked(profiles, cutoff), [cutoff])
        submitted_users = self._scores.read([cutoff]).filter("submitted")
        write_submission(submitted_users, f"{self._output}/submissions/{cutoff}.csv")
        self._record_buyers([cutoff])

    def read(self) -> DataFrame:
        """Return all saved scores with a ``bought`` flag based on the actions ingested so far."""
        actual_buyers = self._buyers.read().hint("merge")
        outcomes = self._scores.read().join(
            actual_buyers, ["cutoff", "user_id"], "left"
        )
        return outcomes.withColumn("bought", isnotnull("n_purchases")).drop(
            "n_purchases"
        )

    def _published(self) -> list[date]:
        return [date.fromisoformat(cutoff) for cutoff in self._scores.layers()]

    def _actions(self) -> DataFrame:
        return build_feature_log(self.extract.read(), self._activity.read(), self._task)

    def _record_buyers(self, cutoffs: Sequence[date]) -> None:
        if cutoffs:
            self._buyers.replace_partitions(
                buyers(self._actions(), cutoffs, self._task), cutoffs
            )

    def _ranked(self, profiles: DataFrame, cutoff: date) -> DataFrame:
        task = self._task
        available_actions = self._actions().filter(
            f"received_at < {timestamp_literal(cutoff)}"
        )
        train_cutoff = cutoff - timedelta(days=task.horizon_days)
        forecast = Forecast(train_cutoff, cutoff, self._list_size, self._trees, task)
        model, candidates = forecast.fit(available_actions, profiles)
        action_counts = (
            filter_target_actions(available_actions, task.lookback(cutoff), task)
            .groupBy("user_id")
            .count()
        )
        scores = model.score(candidates).select("cutoff", "user_id", "prob")
        scores = scores.join(action_counts.hint("merge"), "user_id")
        return with_ranks(materialize(scores), "prob").selectExpr(
            "cutoff",
            "user_id",
            f"{model.balance.n_positive}L AS n_positive",
            "count AS n_actions",
            "prob",
            "place",
            f"place <= {self._list_size} AS submitted",
        )


def _append_delivery_idempotently(
    table: VersionedTable, rows: DataFrame, delivery_id: str
) -> None:
    ingested_ids = table.notes().get("deliveries", [])
    if delivery_id not in ingested_ids:
        table.append(
            rows, compact=lambda layers: layers, deliveries=[*ingested_ids, delivery_id]
        )
