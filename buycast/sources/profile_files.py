"""Parsing of the GBK-encoded profile CSV files, which may contain multiple records per user."""

import threading

from pyspark.sql import DataFrame

from buycast.functions.columns import to_aliased_columns
from buycast.session import temporary_settings
from buycast.sources.delimited import (
    IS_INVALID,
    IS_VALID,
    Field,
    parse_lines,
    checkpoint_parsed_lines,
)

PROFILE_FIELDS = (
    Field("user_id", "user_id", "bigint", required=True),
    Field("age", "age", "string"),
    Field("sex", "sex", "int"),
    Field("user_lv_cd", "user_lv_cd", "int"),
)

# Spark reads these when it resolves ``decode``: allow GBK, and replace invalid bytes instead of failing.
_LENIENT_DECODING_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
_SETTINGS_LOCK = threading.Lock()

# Java decodes bytes outside standard GBK to the replacement, private-use or euro characters.
_INVALID_GBK_PATTERN = r"[\x{FFFD}\p{Co}\x{20AC}]"


def decode_gbk(lines_df: DataFrame) -> DataFrame:
    """Decode ``line_bytes`` into ``line_text``, which is null if the bytes are not valid GBK."""
    with _SETTINGS_LOCK, temporary_settings(
        lines_df.sparkSession, _LENIENT_DECODING_CONF
    ):
        decoded_df = lines_df.selectExpr("*", "decode(line_bytes, 'GBK') AS decoded")
    # Java decodes the bytes A8 92 as the earth sign; other GBK tables map them to the circled plus.
    text_expr = (
        f"if(decoded RLIKE r'{_INVALID_GBK_PATTERN}', NULL, replace(decoded, '♁', '⊕'))"
    )
    return decoded_df.selectExpr(*lines_df.columns, f"{text_expr} AS line_text")


def split_profile_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once and return deduplicated profiles and the invalid lines with their original bytes.

    All profile fields come from the user's last valid line, ordered by file name and line number.
    ``n_lines`` is the number of valid lines for that user.
    """
    parsed_df = checkpoint_parsed_lines(
        parse_lines(decode_gbk(lines_df), PROFILE_FIELDS).drop("line_text")
    )
    latest_profile_expr = (
        "max_by(struct(age, sex, user_lv_cd), struct(file_name, line_no))"
    )
    profiles_df = (
        parsed_df.filter(IS_VALID)
        .groupBy("user_id")
        .agg(*to_aliased_columns(profile=latest_profile_expr, n_lines="count(*)"))
        .select("user_id", "profile.*", "n_lines")
    )
    return profiles_df, parsed_df.filter(IS_INVALID).select(
        "file_name", "line_no", "verdict", "line_bytes"
    )
