"""Helpers for selecting the standard document columns and checkpointing intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from buycast.session import temporary_settings
from buycast.sources.scratch import materialize

TEXT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and a non-null ``text`` from the rows that have an id."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_columns,
    )


def pack_row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions; unpack with ``row.*``."""
    return struct("*").alias("row")


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        # A DataFrame reads this setting at creation time, so create a new one here.
        return materialize(df.select("*"))
