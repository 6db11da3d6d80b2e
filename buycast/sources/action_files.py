"""Parsing of the monthly action CSV files, whose field order and extra fields vary by file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buycast.functions.columns import to_aliased_columns
from buycast.sources.delimited import (
    IS_INVALID,
    IS_VALID,
    Field,
    parse_lines,
    checkpoint_parsed_lines,
)
from buycast.sources.schemas import ACTION_COLUMNS

ACTION_FIELDS = (
    Field("user_id", "user_id", "bigint"),
    Field("sku_id", "sku_id", "bigint"),
    Field("time", "action_time", "timestamp_ntz"),
    Field("type", "action_type", "int"),
    Field("cate", "cate", "int"),
)


def parse_action_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate action lines, given as ``line_text`` or as UTF-8 ``line_bytes``."""
    if "line_text" not in lines_df.columns:
        lines_df = lines_df.withColumn("line_text", expr("string(line_bytes)")).drop(
            "line_bytes"
        )
    return parse_lines(lines_df, ACTION_FIELDS)


def split_action_lines(
    lines_df: DataFrame, wanted: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the valid actions matching ``wanted`` and all invalid lines.

    Both results include the source file name and line number.
    """
    invalid_text_expr = expr(f"if({IS_INVALID}, line_text, NULL)")
    parsed_df = checkpoint_parsed_lines(
        parse_action_lines(lines_df).withColumn("line_text", invalid_text_expr), wanted
    )
    return (
        parsed_df.filter(IS_VALID).select("file_name", "line_no", *ACTION_COLUMNS),
        parsed_df.filter(IS_INVALID).select(
            "file_name", "line_no", "verdict", "line_text"
        ),
    )


def audit_action_lines(lines_df: DataFrame) -> DataFrame:
    """Return the line count and first line number per file and ``verdict``. Requires ``line_no``."""
    by_verdict = parse_action_lines(lines_df).groupBy("file_name", "verdict")
    return by_verdict.agg(
        *to_aliased_columns(n_lines="count(*)", first_line_no="min(line_no)")
    )
