"""Base class and helpers for streaming jobs: folder layout, query startup and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from buycast.session import is_local, temporary_settings
from buycast.settings import Task
from buycast.sources.table import VersionedTable, pin_settings

BUCKET_COLUMN = "user_bucket"
USER_BUCKETS = 16

# Used unless the session overrides them. State grows with the user count, so it is stored off-heap.
# No job emits rows when only the watermark advances, so no-data micro-batches are disabled.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their outputs and checkpoints under ``path``.

    Restarting on the same path resumes from the checkpoint without losing or double-counting rows.
    The first run saves the task and ``settings``. Restarting with different values raises an error,
    since it would mix incompatible results in the same aggregates.
    """

    def __init__(
        self, spark: SparkSession, path: str, task: Task = Task(), **settings: Any
    ) -> None:
        self.spark = spark
        self.path = path
        self.task = task
        self._settings = {"job": type(self).__name__, "task": asdict(task), **settings}

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        pin_settings(self.spark, self.path, **self._settings)
        stream_conf = _build_stream_conf(self.spark)
        with temporary_settings(self.spark, stream_conf), ExitStack() as on_failure:
            queries = []
            for name, writer in self.writers(stream).items():
                writer = writer.trigger(**trigger) if trigger else writer
                queries.append(
                    writer.start(checkpointLocation=f"{self.path}/checkpoints/{name}")
                )
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def _build_stream_conf(spark: SparkSession) -> dict[str, str]:
    conf = {
        name: spark.conf.get(name, default) for name, default in STREAM_DEFAULTS.items()
    }
    if is_local(spark):
        # Every state partition commits files in every batch, so use one per core in local mode.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return conf


def upsert_changes(
    aggregate_df: DataFrame,
    table: VersionedTable,
    then: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Return a writer that upserts each batch's updated aggregate rows and calls ``then``.

    The rows contain totals rather than increments, so reprocessing a batch is idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)
        if then:
            then()

    table.create(aggregate_df.schema)
    return aggregate_df.writeStream.outputMode("update").foreachBatch(write_batch)


def append_batch_idempotently(
    table: VersionedTable,
    batch_df: DataFrame,
    batch_id: int,
    compact: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append a micro-batch, skipping it if it was already committed before a restart.

    A partition that accumulates too many layers is rewritten as a single layer by applying
    ``compact`` to its rows.
    """
    if batch_id > table.notes().get("batch_id", -1):
        table.append(batch_df, compact, batch_id=batch_id)


def with_user_bucket(df: DataFrame, user_buckets: int) -> DataFrame:
    """Add the hash bucket column used to partition user tables."""
    return df.withColumn(
        BUCKET_COLUMN, expr(f"int(pmod(xxhash64(user_id), {user_buckets}))")
    )


def get_affected_partitions(batch_df: DataFrame, partition_column: str) -> list[Any]:
    """Return the distinct partition values (dates or buckets) in a batch."""
    return [
        value for (value,) in batch_df.select(partition_column).distinct().collect()
    ]
