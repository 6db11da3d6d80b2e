import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from buycast.queries import shop
from buycast.session import temporary_settings
from tests.messy_shop import write_messy_shop

# Disabling the optimising JIT compiler and caching generated code speeds up many short queries.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A session whose time zone has a mid-season DST transition, which must not affect results."""
    return (
        SparkSession.builder.master("local[*]")
        .config(map=SMALL_DATA_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Path to a dataset of about 2,000 candidates whose activity predicts their purchases."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Path to a dataset with 10x the users, enough to evaluate a model on small categories too."""
    return sample_data_dir("sf0.1")


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("messy_shop")
    write_messy_shop(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def actions(spark, messy_shop) -> DataFrame:
    return shop.actions(spark, messy_shop)


@pytest.fixture(scope="session")
def profiles(spark, messy_shop) -> DataFrame:
    return shop.profiles(spark, messy_shop)
