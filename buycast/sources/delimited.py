"""Parsing and validation of numbered CSV lines using each file's own header."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buycast.functions.columns import with_optimizer_barrier
from buycast.functions.csv_text import split_fields, cast_field, unquote
from buycast.operators.skew import lookup_join
from buycast.sources.lines import get_header_lines, checkpoint_with_line_numbers

IS_VALID = "verdict IN ('complete', 'incomplete')"
IS_INVALID = "verdict NOT IN ('complete', 'incomplete', 'header')"


class Field(NamedTuple):
    """Maps a CSV field to an output column. The field must appear exactly once in every header."""

    heading: str
    column: str
    dtype: str
    required: bool = False


def parse_lines(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``line_text``, adding a typed column per field and a validation status (``verdict``).

    Each line gets the first status that applies:

    - ``header``: it is line 1. For text files, ``checkpoint_parsed_lines`` assigns this status.
    - ``no_header``: the file's line 1 is missing or does not contain each field exactly once.
    - ``bad_encoding``: its text is null because it could not be decoded.
    - ``blank``: it is empty.
    - ``repeated_header``: it duplicates line 1.
    - ``bad_shape``: its quoting is malformed, or its field count differs from the header's.
    - ``bad_number``, ``bad_time``: a non-empty field cannot be cast to its type.
    - ``missing_key``: a required field is empty.
    - ``incomplete``: an optional field is empty. The line is valid and the value is null.
    - ``complete``: none of the above.
    """
    text_columns = [f"text_{field.column}" for field in fields]
    parsed_df = (
        lookup_join(
            lines_df,
            _parse_header_layouts(lines_df, fields),
            ["file_name"],
            spread_by="line_text",
        )
        .selectExpr("*", f"{split_fields('line_text')} AS cells")
        .selectExpr(
            "*",
            *(
                f"{unquote(f'get(cells, places[{i}])')} AS {name}"
                for i, name in enumerate(text_columns)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{cast_field(name, f.dtype)} AS {f.column}"
                for name, f in zip(text_columns, fields)
            ),
        )
        .selectExpr(
            *lines_df.columns,
            *(f.column for f in fields),
            f"{_verdict_expr(fields)} AS verdict",
        )
    )
    return _mark_headers(parsed_df) if "line_no" in lines_df.columns else parsed_df


def checkpoint_parsed_lines(parsed_df: DataFrame, wanted: str = "true") -> DataFrame:
    """Checkpoint invalid lines and valid lines matching ``wanted``. A load makes no other copy."""
    parsed_df = parsed_df.select(with_optimizer_barrier("*"))
    return _mark_headers(
        checkpoint_with_line_numbers(parsed_df, f"{IS_INVALID} OR {wanted}")
    )


def _mark_headers(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn("verdict", expr("if(line_no = 1, 'header', verdict)"))


def _parse_header_layouts(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the header text, field count and field indices for each file with a valid header."""
    field_indices = ", ".join(
        f"int(array_position(headings, '{f.heading}')) - 1" for f in fields
    )
    is_valid_header = " AND ".join(
        f"size(filter(headings, h -> h = '{f.heading}')) = 1" for f in fields
    )
    return (
        get_header_lines(lines_df)
        .selectExpr(
            "*",
            f"transform({split_fields('line_text')}, h -> {unquote('h')}) AS headings",
        )
        .filter(is_valid_header)
        .selectExpr(
            "file_name",
            "line_text AS header",
            "size(headings) AS width",
            f"array({field_indices}) AS places",
        )
    )


def _verdict_expr(fields: Sequence[Field]) -> str:
    def any_of(conditions: list[str]) -> str:
        return " OR ".join(conditions) or "false"

    def is_malformed(*dtypes: str) -> str:
        columns = [field.column for field in fields if field.dtype in dtypes]
        return any_of(
            [f"({column} IS NULL AND text_{column} <> '')" for column in columns]
        )

    return f"""CASE
        WHEN header IS NULL THEN 'no_header'
        WHEN line_text IS NULL THEN 'bad_encoding'
        WHEN line_text = '' THEN 'blank'
        WHEN line_text = header THEN 'repeated_header'
        WHEN cells IS NULL OR size(cells) <> width THEN 'bad_shape'
        WHEN {is_malformed("bigint", "int")} THEN 'bad_number'
        WHEN {is_malformed("timestamp_ntz")} THEN 'bad_time'
        WHEN {any_of([f"{f.column} IS NULL" for f in fields if f.required])} THEN 'missing_key'
        WHEN {any_of([f"{f.column} IS NULL" for f in fields])} THEN 'incomplete'
        ELSE 'complete' END"""
