"""Streaming sources for actions, and replay of a stored log as a stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from buycast.operators.slices import deliveries
from buycast.sources.files import FileSystemClient
from buycast.sources.lines import scan_lines
from buycast.sources.schemas import ACTIONS
from buycast.streaming.job import StreamJob

FILES_PER_BATCH = 10_000

# By default Spark skips files a week older than the newest, which can miss moved or copied files.
MAX_FILE_AGE = "365000d"


def read_action_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet action files that land in ``folder``, oldest first, regardless of age."""
    return _create_stream_reader(spark, files_per_batch).schema(ACTIONS).parquet(folder)


def read_csv_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of CSV files that land in ``folder``. A file never spans micro-batches."""
    return scan_lines(_create_stream_reader(spark, files_per_batch), folder)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def replay(job: StreamJob, actions_df: DataFrame, bounds: Sequence[date]) -> DataFrame:
    """Replay a stored log through a job in arrival order, and return the job's output.

    The log is split into deliveries at ``bounds``. The job starts and stops once per delivery, as
    it would under a scheduler. Use this to test a job on historical data before deploying it.
    Each delivery is written atomically and only once, so an interrupted replay of the same log
    resumes where it stopped.
    """
    landing_path = f"{job.path}/replayed"
    fs = FileSystemClient(job.spark, landing_path)
    for index, delivery_df in enumerate(deliveries(actions_df, bounds)):
        if not fs.exists(f"{landing_path}/{index}"):
            with fs.staging_folder(beside=landing_path) as staging:
                delivery_df.write.parquet(staging)
                fs.move_file(staging, f"{landing_path}/{index}")
        job.catch_up(read_action_stream(job.spark, f"{landing_path}/*"))
    return job.read()
