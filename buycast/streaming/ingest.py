"""Streaming versions of the batch loads: raw files to action log, and log to category extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from buycast.functions.columns import to_aliased_columns
from buycast.operators.slices import DATE_COLUMN, filter_by_category, with_action_date
from buycast.settings import Task
from buycast.sources.action_files import ACTION_FIELDS, split_action_lines
from buycast.sources.lines import with_positions
from buycast.sources.schemas import ACTIONS
from buycast.sources.table import VersionedTable
from buycast.streaming.job import StreamJob, append_batch_idempotently

# Malformed lines have no date, so the quarantine is partitioned into groups of this many batches.
BATCHES_PER_RUN = 1000


class ActionFileIngest(StreamJob):
    """Parses lines from ``read_csv_file_stream`` into an action log and a quarantine table.

    Each file is parsed using its own header.
    """

    def __init__(self, spark: SparkSession, path: str, task: Task = Task()) -> None:
        super().__init__(spark, path, task)
        self.log = VersionedTable(spark, f"{path}/action_log", partition_by=DATE_COLUMN)
        self.quarantine = VersionedTable(
            spark, f"{path}/action_quarantine", partition_by="batch_run"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        fields_ddl = ", ".join(
            f"{field.column} {field.dtype}" for field in ACTION_FIELDS
        )
        schema_ddl = (
            f"file_name string, line_no bigint, {fields_ddl}, {DATE_COLUMN} date"
        )
        self.log.create(StructType.fromDDL(schema_ddl))
        return {"files": stream.writeStream.foreachBatch(self._load)}

    def read(self) -> DataFrame:
        return self.log.read()

    def summary(self) -> DataFrame:
        """Count rows, distinct users, target rows and target purchases per file and action date."""
        is_target = self.task.is_target
        day_columns = to_aliased_columns(
            action_day=f"coalesce(string({DATE_COLUMN}), 'unknown')"
        )
        return (
            self.read()
            .groupBy("file_name", *day_columns)
            .agg(
                *to_aliased_columns(
                    n_rows="count(*)",
                    n_users="count(DISTINCT user_id)",
                    n_target=f"count_if({is_target})",
                    n_purchases=f"count_if({is_target} AND {self.task.is_purchase})",
                )
            )
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        actions_df, malformed_df = split_action_lines(with_positions(batch_df))
        malformed_df = malformed_df.withColumn(
            "batch_run", lit(batch_id // BATCHES_PER_RUN)
        )
        append_batch_idempotently(self.quarantine, malformed_df, batch_id)
        append_batch_idempotently(self.log, with_action_date(actions_df), batch_id)


class CategoryExtract(StreamJob):
    """Appends the target category's actions to Parquet files partitioned by action date."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.task.require_one_category()
        extract_df = with_action_date(filter_by_category(stream, self.task.category))
        writer = extract_df.writeStream.format("parquet").partitionBy(DATE_COLUMN)
        return {"extract": writer.option("path", f"{self.path}/extract")}

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(f"{ACTIONS}, {DATE_COLUMN} date")
        return reader.parquet(f"{self.path}/extract").drop("cate")
