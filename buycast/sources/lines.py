"""Read raw text files as numbered lines for validation and parsing.

Spark's CSV reader applies one schema to all files by position and does not report the line numbers
of malformed records. Numbering lets each file use its own header and makes invalid lines traceable.

Lines from an archive already have ``line_no``. Lines from text files carry ``split_start`` and
``position`` through parsing instead, until ``checkpoint_with_line_numbers`` numbers them.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, struct, when
from pyspark.sql.streaming import DataStreamReader

from buycast.functions.columns import to_aliased_columns
from buycast.operators.skew import lookup_join
from buycast.sources.scratch import materialize


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files at ``path`` as undecoded lines, with their file name and input split offset."""
    return reader.text(path).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "binary(value) AS line_bytes",
    )


def with_positions(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` column to the output of ``scan_lines``, consecutive within each split."""
    return lines_df.withColumn("position", monotonically_increasing_id())


def get_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for the first line of each file."""
    if "line_no" in lines_df.columns:
        return lines_df.filter("line_no = 1").select("file_name", "line_text")
    by_file = lines_df.filter("split_start = 0").groupBy("file_name")
    return by_file.agg(*to_aliased_columns(line_text="min_by(line_text, position)"))


def checkpoint_with_line_numbers(
    lines_df: DataFrame, wanted: str = "true"
) -> DataFrame:
    """Checkpoint the lines matching the ``wanted`` predicate and return them with ``line_no``.

    A large file is read by many tasks. Each numbers its own split, and the line counts of earlier
    splits give the offset, so no lines are shuffled. Filtered-out lines keep only their position,
    because they still contribute to those counts.
    """
    if "line_no" in lines_df.columns:
        return materialize(lines_df.filter(wanted))
    split_keys = ["file_name", "split_start"]
    content_expr = when(
        expr(wanted), struct(*lines_df.drop(*split_keys, "position").columns)
    )
    checkpointed_df = materialize(
        lines_df.select(*split_keys, "position", content_expr.alias("content"))
    )
    offsets_df = (
        checkpointed_df.groupBy(*split_keys)
        .agg(*to_aliased_columns(n_lines="count(*)", last_position="max(position)"))
        .selectExpr(
            *split_keys,
            "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_position "
            "AS shift",
        )
    )
    joined_df = lookup_join(
        checkpointed_df.filter("content IS NOT NULL"),
        offsets_df,
        split_keys,
        "position",
    )
    return joined_df.selectExpr("file_name", "position + shift AS line_no", "content.*")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from text files or from a ``.parquet`` archive of numbered lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    lines_df = scan_lines(spark.read, path)
    file_names = [file.rpartition("/")[2] for file in lines_df.inputFiles()]
    if len(set(file_names)) < len(file_names):
        raise ValueError(f"the files at {path} must have different names")
    return with_positions(lines_df)
