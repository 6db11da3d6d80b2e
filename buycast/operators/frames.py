"""Helpers to create small DataFrames, union DataFrames and fill in missing report keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [() for _ in struct_type]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )


def union_by_name(tables: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), tables)


def fill_missing_keys(
    report: DataFrame, key: str, values: Iterable[object]
) -> DataFrame:
    """Return one report row per key in ``values``, filled with nulls where the key is missing.

    ``report`` must have at most one row per ``key``.
    """
    schema = f"{key} {report.schema[key].dataType.simpleString()}"
    expected_keys = create_small_dataframe(
        report.sparkSession, ([value] for value in values), schema
    )
    return expected_keys.join(broadcast(report), key, "left")
