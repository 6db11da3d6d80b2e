"""Cross-document line deduplication in plain Spark SQL, for boilerplate such as menus and footers.

Detection shuffles only hashes. It produces a run-length encoded keep bitmap per document, which is
small enough to persist and can be applied the next time the texts are read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    lag,
    length,
    lit,
    posexplode,
    rank,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from buycast.functions.columns import with_optimizer_barrier, to_aliased_columns
from buycast.llm.frames import TEXT_KEY, checkpoint_and_free_shuffles, select_texts
from buycast.llm.words import ascii_lower

WHITESPACE = " \t\n\x0b\x0c\r"
HOT_KEY_MIN_LINES = 2_000
MAX_HOT_KEYS = 100_000

_HASH_COLUMNS = ["high", "low"]
_LINE_ID_COLUMNS = ["doc_id", "text_hash", "line_no"]

# Runs of kept lines between `stops`: the sorted dropped line numbers, followed by the line count.
_KEEP_RUNS_SQL = """
    filter(
        transform(stops, (stop, i) -> named_struct(
            'start', coalesce(get(stops, i - 1) + 1, 0),
            'length', stop - coalesce(get(stops, i - 1) + 1, 0))),
        run -> run.length > 0)
"""


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    hot_key_min_lines: int = HOT_KEY_MIN_LINES,
) -> DataFrame:
    """Build bitmaps that drop lines whose key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and ASCII
    letters lowercased. Lines with keys shorter than ``min_length`` code points are always kept.
    ``keep_first`` also keeps each key's first occurrence, ordered by document id and line number.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``, which encodes
    the bitmap as zero-based (start, length) runs of kept lines. A null or empty text has one empty
    line. Rows with a null id are dropped, duplicate rows count once and share a bitmap, and other
    columns are ignored. ``hot_key_min_lines`` affects only the query plan; see ``_find_hot_keys``.
    """
    keys = transform(
        _split_lines(), lambda line: ascii_lower(btrim(line, lit(WHITESPACE)))
    )
    hashes = transform(
        keys, lambda key: when(length(key) >= min_length, _hash_line_key(key))
    )
    hashed = checkpoint_and_free_shuffles(
        select_texts(docs).select(*TEXT_KEY, hashes.alias("hashes"))
    )
    lines = (
        hashed.select(*TEXT_KEY, posexplode("hashes").alias("line_no", "hash"))
        .filter("hash IS NOT NULL")
        .select("hash.*", *_LINE_ID_COLUMNS)
    )
    frequent_lines = _with_key_statistics(lines, hot_key_min_lines).filter(
        col("n_documents") >= min_documents
    )
    dropped_lines = (
        frequent_lines.filter("NOT is_first") if keep_first else frequent_lines
    )
    end_markers = hashed.select(*TEXT_KEY, size("hashes").alias("line_no"))
    return (
        dropped_lines.select(*_LINE_ID_COLUMNS)
        .union(end_markers)
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_set("line_no")).alias("stops"))
        .select(
            *TEXT_KEY,
            *to_aliased_columns(
                n_lines="bigint(element_at(stops, -1))",
                n_dropped="bigint(size(stops) - 1)",
                keep_runs=_KEEP_RUNS_SQL,
            ),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines using its keep bitmap.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the filtered ``text`` for every row with a
    non-null id. Texts without a matching bitmap, including those modified since the bitmaps were
    built, are returned unchanged.
    """
    bitmaps_with_drops = bitmaps.filter("n_dropped > 0").select(
        *TEXT_KEY, "n_dropped", "keep_runs"
    )
    joined = select_texts(docs).join(bitmaps_with_drops.hint("merge"), TEXT_KEY, "left")
    kept_lines_sql = (
        "flatten(transform(keep_runs, run -> slice(lines, run.start + 1, run.length)))"
    )
    return joined.select(
        "doc_id",
        "n_dropped",
        "keep_runs",
        with_optimizer_barrier(_split_lines().alias("lines")),
    ).selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "coalesce(n_dropped, 0) AS n_dropped",
        f"array_join(coalesce({kept_lines_sql}, lines), '\\n') AS text",
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_line_key(key: Column) -> Column:
    """Hash a key to 128 bits, making collisions negligible even across a trillion lines."""
    return struct(xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low"))


def _with_key_statistics(lines: DataFrame, hot_key_min_lines: int) -> DataFrame:
    """Add each key's document frequency (``n_documents``) and first-occurrence flag (``is_first``).

    A single range shuffle co-locates each key's lines, sorted by document and position, so one
    ordered pass finds the first occurrence in each document. To avoid skew, hot keys are also
    partitioned by document and get their totals from a broadcast of at most ``MAX_HOT_KEYS`` rows.
    """
    partitioned = (
        lines.join(
            broadcast(_find_hot_keys(lines, hot_key_min_lines)), _HASH_COLUMNS, "left"
        )
        .withColumn("part", expr("if(hot_documents IS NULL, 0, doc_id)"))
        .repartitionByRange(*_HASH_COLUMNS, "part")
        .sortWithinPartitions(*_HASH_COLUMNS, "part", *_LINE_ID_COLUMNS)
    )
    ordered_window = Window.partitionBy(*_HASH_COLUMNS, "part").orderBy(
        *_LINE_ID_COLUMNS
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_documents = count_if(~col("previous").eqNullSafe(col("doc_id"))).over(
        unbounded_window
    )
    is_first = rank().over(ordered_window) == 1
    return partitioned.withColumn(
        "previous", lag("doc_id").over(ordered_window)
    ).select(
        *_LINE_ID_COLUMNS,
        coalesce("hot_documents", n_documents).alias("n_documents"),
        coalesce(col("hot_first") == struct(*_LINE_ID_COLUMNS), is_first).alias(
            "is_first"
        ),
    )


def _find_hot_keys(lines: DataFrame, hot_key_min_lines: int) -> DataFrame:
    """Detect hot keys by sampling, then compute their exact document counts and first occurrences.

    A key is hot if its estimated line count is at least ``hot_key_min_lines``. The choice of hot
    keys never affects the deduplication result.
    """
    sample_fraction = min(1.0, 20 / hot_key_min_lines)
    sample_counts = (
        lines.sample(sample_fraction, seed=0).groupBy(*_HASH_COLUMNS).count()
    )
    hot_keys = sample_counts.filter(
        col("count") >= sample_fraction * hot_key_min_lines
    ).orderBy(desc("count"), *_HASH_COLUMNS)
    return checkpoint_and_free_shuffles(
        lines.join(broadcast(hot_keys.limit(MAX_HOT_KEYS)), _HASH_COLUMNS, "left_semi")
        .groupBy(*_HASH_COLUMNS, "doc_id")
        .agg(F.min(struct(*_LINE_ID_COLUMNS)).alias("first"))
        .groupBy(*_HASH_COLUMNS)
        .agg(*to_aliased_columns(hot_documents="count(*)", hot_first="min(first)"))
    )
