"""Features updated incrementally from the action stream.

Each is a fixed-width aggregate, which Spark partially aggregates within every input partition
before the shuffle, so very active users do not cause skew. The tables are partitioned by date or
user bucket, and a micro-batch only updates the partitions it has rows for.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, window
from pyspark.sql.streaming import DataStreamWriter

from buycast.functions.columns import to_aliased_columns, select_expressions
from buycast.functions.time import Period
from buycast.operators.slices import (
    DATE_COLUMN,
    filter_by_period,
    filter_target_actions,
    with_action_date,
)
from buycast.operators.tallies import ActionAggregator, type_count_exprs
from buycast.settings import Task
from buycast.sources.schemas import ACTIONS
from buycast.sources.scratch import materialize
from buycast.sources.table import VersionedTable
from buycast.streaming.job import (
    BUCKET_COLUMN,
    USER_BUCKETS,
    StreamJob,
    append_batch_idempotently,
    get_affected_partitions,
    upsert_changes,
    with_user_bucket,
)


class DailyUserCounts(StreamJob):
    """Maintains daily action counts per user and action type.

    Rows received before their event time, or more than ``max_delay_hours`` after it, go to a side
    output. All other rows are counted regardless of arrival order: each batch adds to the stored
    counts for its dates, so there is no watermark that a bad timestamp could advance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_delay_hours: int = 48,
        task: Task = Task(),
    ) -> None:
        super().__init__(spark, path, task, max_delay_hours=max_delay_hours)
        self._max_delay_hours = max_delay_hours
        self._keys = [DATE_COLUMN, *task.keys]
        self._counts = VersionedTable(
            spark, f"{path}/daily_counts", DATE_COLUMN, self._keys
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        actions_df = stream.filter(self.task.is_target).dropna(
            subset=["user_id", "action_time"]
        )
        deadline = f"action_time + INTERVAL {self._max_delay_hours} HOURS"
        is_on_time = f"(received_at BETWEEN action_time AND {deadline}) IS TRUE"
        self._counts.create(self._count(actions_df).schema)
        side_output_writer = actions_df.filter(
            f"NOT ({is_on_time})"
        ).writeStream.format("parquet")
        return {
            "daily_counts": actions_df.filter(is_on_time).writeStream.foreachBatch(
                self._add
            ),
            "set_aside": side_output_writer.option("path", f"{self.path}/set_aside"),
        }

    def read(self) -> DataFrame:
        return self._counts.read()

    def read_set_aside(self) -> DataFrame:
        return self.spark.read.schema(ACTIONS).parquet(f"{self.path}/set_aside")

    def _count(self, actions_df: DataFrame) -> DataFrame:
        per_day = with_action_date(actions_df).groupBy(*self._keys)
        return per_day.agg(
            *to_aliased_columns(n_actions="count(*)", **type_count_exprs(self.task))
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = materialize(self._count(batch_df))
        stored_counts_df = self._counts.read(
            get_affected_partitions(batch_counts_df, DATE_COLUMN)
        )
        sum_exprs = {
            name: f"sum({name})" for name in ("n_actions", *self.task.count_names)
        }
        totals_df = (
            batch_counts_df.withColumn("is_new", lit(True))
            .unionByName(stored_counts_df, allowMissingColumns=True)
            .groupBy(*self._keys)
            .agg(*to_aliased_columns(**sum_exprs, changed="bool_or(is_new)"))
        )
        append_batch_idempotently(
            self._counts, totals_df.filter("changed").drop("changed"), batch_id
        )


class TrailingHourFeatures(StreamJob):
    """Maintains counts by action type and active hours over sliding windows.

    Windows span ``hours`` and slide by ``every_hours``. There is no watermark, so late rows are
    never dropped and state is retained for all of ``period``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Period,
        hours: int = 16,
        every_hours: int = 4,
        task: Task = Task(),
    ) -> None:
        super().__init__(
            spark, path, task, period=asdict(period), window=(hours, every_hours)
        )
        self._tally = ActionAggregator(task, period)
        self._window = window("action_time", f"{hours} hours", f"{every_hours} hours")
        self._features = VersionedTable(
            spark,
            f"{path}/hour_features",
            "window_date",
            key=["window_end", *task.keys],
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        partial_aggs_df = self._tally.of_each(
            filter_target_actions(stream, self._tally.period, self.task)
        )
        windows_df = self._tally.merge(partial_aggs_df, [self._window, *self.task.keys])
        measures = select_expressions(
            self._tally.measures(), [*self.task.count_names, "active_hours"]
        )
        window_end = col("window.end").alias("window_end")
        features_df = windows_df.select(
            window_end, *self.task.keys, *to_aliased_columns(**measures)
        )
        features_df = features_df.withColumn("window_date", expr("date(window_end)"))
        return {"hour_features": upsert_changes(features_df, self._features)}

    def read(self) -> DataFrame:
        return self._features.read().drop("window_date")


class UserState(StreamJob):
    """Maintains per-user action counts, day counts and latest timestamps over ``period``.

    Columns prefixed with ``all_`` cover all categories; the rest cover the target category.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Period,
        task: Task = Task(),
        user_buckets: int = USER_BUCKETS,
    ) -> None:
        task.require_one_category()
        super().__init__(
            spark, path, task, period=asdict(period), user_buckets=user_buckets
        )
        self._tally = ActionAggregator(task, period)
        self._user_buckets = user_buckets
        self._users = VersionedTable(
            spark, f"{path}/user_state", BUCKET_COLUMN, key=["user_id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        aggregator = self._tally
        overall_exprs = aggregator.measures()
        target_exprs = aggregator.measures(prefix="target_")
        columns = to_aliased_columns(
            all_active_days=overall_exprs["active_days"],
            all_last_action=overall_exprs["last_action"],
            **select_expressions(target_exprs, self.task.count_names),
            **select_expressions(
                target_exprs, ["active_days", "last_action", "buy_days", "last_buy"]
            ),
        )
        partial_aggs_df = aggregator.of_each(
            filter_by_period(stream, aggregator.period).filter("user_id IS NOT NULL")
        )
        target_aggs = aggregator.aggregates("target_", only=self.task.is_target)
        users_df = aggregator.merge(partial_aggs_df, ["user_id"], **target_aggs).select(
            "user_id", *columns
        )
        users_df = with_user_bucket(users_df, self._user_buckets)
        return {"user_state": upsert_changes(users_df, self._users)}

    def read(self) -> DataFrame:
        return self._users.read().drop(BUCKET_COLUMN)
