"""The submission file: the listed users, best first, as ``user_id,sku_id``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buycast.sources.files import FileSystemClient

log = logging.getLogger(__name__)

# The model predicts buyers, not products, so every row uses this placeholder product id.
PLACEHOLDER_SKU_ID = -1


def with_placeholder_sku(users_df: DataFrame) -> DataFrame:
    return users_df.withColumn("sku_id", lit(PLACEHOLDER_SKU_ID).cast("bigint"))


def write_submission(ranked_df: DataFrame, path: str) -> int:
    """Write ranked users (``place``, ``user_id``) to a single CSV file and return the row count.

    The ranking has a fixed size, so a single task can write it. The completed file then
    atomically replaces any existing one.
    """
    fs = FileSystemClient(ranked_df.sparkSession, path)
    sorted_df = (
        with_placeholder_sku(ranked_df).repartition(1).sortWithinPartitions("place")
    )
    with fs.staging_folder(beside=path) as staging:
        sorted_df.select("user_id", "sku_id").write.csv(
            staging, header=True, compression="none"
        )
        (part_file,) = (name for name in fs.names(staging) if name.startswith("part-"))
        fs.move_file(f"{staging}/{part_file}", path)
    n_rows = ranked_df.count()
    log.info("wrote %d users to %s", n_rows, path)
    return n_rows


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission file, failing on an unexpected header or malformed lines."""
    return spark.read.csv(
        path,
        "user_id bigint, sku_id bigint",
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
