"""Streaming jobs that derive labels and submission metrics from incoming purchases."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from buycast.functions.columns import to_aliased_columns
from buycast.functions.rates import f11
from buycast.functions.time import (
    Period,
    date_literal,
    hours_between,
    timestamp_literal,
)
from buycast.operators.frames import fill_missing_keys
from buycast.operators.slices import filter_target_actions, filter_target_purchases
from buycast.settings import Task
from buycast.sources.scratch import materialize
from buycast.sources.table import VersionedTable
from buycast.streaming.job import StreamJob, upsert_changes


class DailyLabels(StreamJob):
    """Maintains ``first_buy`` and ``label`` for users active on the day before each daily cutoff.

    An action marks its user active for the next cutoff, and a purchase also applies to earlier
    cutoffs whose horizon contains it. Both are aggregated into one state row per cutoff and user,
    regardless of arrival order. Unlike a stream-stream join, this buffers no rows, and a
    late-arriving purchase updates a previously written label.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        first: date,
        last: date,
        task: Task = Task(),
    ) -> None:
        super().__init__(spark, path, task, period=(first, last))
        self._first, self._last = first, last
        self._labels = VersionedTable(
            spark, f"{path}/labels", "cutoff", key=["cutoff", *task.keys]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        task = self.task
        period = Period(self._first - timedelta(days=1), task.labels_end(self._last))
        earliest_cutoff = f"day + 1 - if({task.is_purchase}, {task.horizon_days}, 0)"
        labels_df = (
            filter_target_actions(stream, period, task)
            .withColumn("day", expr("date(action_time)"))
            .withColumn(
                "cutoff", expr(f"explode(sequence({earliest_cutoff}, day + 1))")
            )
            .filter(
                f"cutoff BETWEEN {date_literal(self._first)} AND {date_literal(self._last)}"
            )
            .groupBy("cutoff", *task.keys)
            .agg(
                *to_aliased_columns(
                    was_active="bool_or(day < cutoff)",
                    first_buy="min(if(day >= cutoff, action_time, NULL))",
                )
            )
            .filter("was_active")
            .selectExpr(
                "cutoff", *task.keys, "first_buy", "int(first_buy IS NOT NULL) AS label"
            )
        )
        return {"labels": upsert_changes(labels_df, self._labels)}

    def read(self) -> DataFrame:
        return self._labels.read()


class SubmissionTracker(StreamJob):
    """Tracks a fixed submission's cumulative buyers, hits and F11 hourly over a cutoff's horizon."""

    def __init__(
        self, listed: DataFrame, path: str, cutoff: date, task: Task = Task()
    ) -> None:
        task.require_one_category()
        self._cutoff = cutoff
        self._listed = materialize(
            listed.selectExpr("user_id", "true AS is_listed").distinct()
        )
        summary_df = self._listed.selectExpr("count(*)", "bit_xor(xxhash64(user_id))")
        self._n_listed, digest = summary_df.first()
        super().__init__(listed.sparkSession, path, task, cutoff=cutoff, list=digest)
        self._buyers = VersionedTable(self.spark, f"{path}/buyers", key=["user_id"])
        self._figures = VersionedTable(self.spark, f"{path}/figures")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        hours_to_purchase = hours_between(
            timestamp_literal(self._cutoff), "min(action_time)"
        )
        first_purchases_df = (
            filter_target_purchases(stream, self.task.horizon(self._cutoff), self.task)
            .groupBy("user_id")
            .agg(*to_aliased_columns(hours_elapsed=f"int({hours_to_purchase}) + 1"))
        )
        return {
            "buyers": upsert_changes(
                first_purchases_df, self._buyers, then=self._publish
            )
        }

    def read(self) -> DataFrame:
        return self._figures.ensure(self._hourly_figures)

    def _publish(self) -> None:
        self._figures.replace(self._hourly_figures())

    def _hourly_figures(self) -> DataFrame:
        hourly_counts_df = (
            self._buyers.read()
            .join(self._listed, "user_id", "left")
            .groupBy("hours_elapsed")
            .agg(
                *to_aliased_columns(new_buyers="count(*)", new_hits="count(is_listed)")
            )
        )
        hours = range(1, 24 * self.task.horizon_days + 1)
        return (
            fill_missing_keys(hourly_counts_df, "hours_elapsed", hours)
            .fillna(0)
            .selectExpr(
                "hours_elapsed",
                f"{self._n_listed}L AS n_predicted",
                "sum(new_buyers) OVER (ORDER BY hours_elapsed) AS n_truth",
                "sum(new_hits) OVER (ORDER BY hours_elapsed) AS hits",
            )
            .select("*", *to_aliased_columns(f11=f11()))
        )
