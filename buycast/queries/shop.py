"""Table readers, paths and cutoff dates for the shop dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buycast.sources import schemas
from buycast.sources.files import fingerprint
from buycast.sources.scratch import output_folder, reusable_folder

BACKTEST_TRAIN_CUTOFF = date(2016, 4, 4)
BACKTEST_CUTOFF = date(2016, 4, 9)
FORECAST_TRAIN_CUTOFF = date(2016, 4, 11)
FORECAST_CUTOFF = date(2016, 4, 16)

TRAIN_CUTOFFS = (BACKTEST_TRAIN_CUTOFF, FORECAST_TRAIN_CUTOFF)
ALL_CUTOFFS = (
    BACKTEST_TRAIN_CUTOFF,
    BACKTEST_CUTOFF,
    FORECAST_TRAIN_CUTOFF,
    FORECAST_CUTOFF,
)

# Training cutoffs spaced one horizon apart, ending at the backtest's training cutoff.
STACKED_CUTOFFS = (
    date(2016, 3, 20),
    date(2016, 3, 25),
    date(2016, 3, 30),
    BACKTEST_TRAIN_CUTOFF,
)

# The earliest cutoff with a complete lookback window.
FIRST_FULL_CUTOFF = date(2016, 3, 2)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def fingerprint_tables(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a fingerprint that identifies the current contents of ``tables``."""
    return fingerprint(spark, *(table_path(data_dir, name) for name in tables))


def resumable_job_dir(
    spark: SparkSession, data_dir: str, job_name: str, *extra_tables: str
) -> str:
    """Return the output directory for a job that resumes its previous run on the same inputs."""
    tables = ("user_actions", *extra_tables)
    return output_folder(
        spark, job_name, *(table_path(data_dir, name) for name in tables)
    )


def raw_file_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the archived action files and profile files."""
    return table_path(data_dir, "action_csv_lines"), table_path(
        data_dir, "profile_csv_lines"
    )


def warehouse_dir(spark: SparkSession) -> str:
    """Return the warehouse directory shared by all queries that start from the raw files."""
    return reusable_folder(spark, "warehouse")


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ACTIONS).parquet(
        table_path(data_dir, "user_actions")
    )


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PROFILES).parquet(
        table_path(data_dir, "user_profiles")
    )


def read_actions_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return actions(spark, data_dir), profiles(spark, data_dir)


def read_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ACTION_LINES).parquet(
        table_path(data_dir, "action_csv_lines")
    )


def read_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "profile_csv_lines")
    return spark.read.schema(schemas.PROFILE_LINES).parquet(path)
