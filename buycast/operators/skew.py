"""Skew-aware aggregations and joins for data with hot keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, when, xxhash64

from buycast.functions.columns import with_optimizer_barrier, to_aliased_columns
from buycast.sources.scratch import materialize

MAX_HEAVY_USERS = 10_000
MIN_HEAVY_ROWS = 100_000
BROADCAST_BYTES = 32 * 1024 * 1024
SALT_BUCKETS = 4096
PLACEHOLDER_IDS = 65_536
ROWS_PER_TASK = 1_000_000


def estimate_partition_count(n_rows: int) -> int:
    """Return the partition count needed to limit each task to about ``ROWS_PER_TASK`` rows."""
    return math.ceil(n_rows / ROWS_PER_TASK)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` to process ``n_rows`` rows at up to about ``ROWS_PER_TASK`` per task.

    Spark sizes partitions from the session config and the shuffle size in bytes. Neither reflects
    how much memory narrow rows need once they are exploded after the shuffle.
    """
    n_partitions = estimate_partition_count(n_rows)
    if n_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def find_heavy_users(actions: DataFrame, min_rows: int = MIN_HEAVY_ROWS) -> list[int]:
    """Return the users with more than ``min_rows`` rows, limited to the top ``MAX_HEAVY_USERS``.

    Every other user has at most ``min_rows`` rows or under ``1 / MAX_HEAVY_USERS`` of all rows.
    """
    return _find_heavy_users_and_total(actions, min_rows)[0]


def _find_heavy_users_and_total(
    actions: DataFrame, min_rows: int, row_weight: int | str = 1
) -> tuple[list[int], int]:
    """Return the heavy user IDs and the total weight of all rows, in a single scan."""
    counts_df = actions.rollup("user_id").agg(
        *to_aliased_columns(n_rows="count(*)", weight=f"sum({row_weight})")
    )
    counts_df = counts_df.filter(f"user_id IS NULL OR n_rows > {min_rows}")
    top_rows = (
        counts_df.orderBy(desc("n_rows"), "user_id")
        .limit(MAX_HEAVY_USERS + 1)
        .collect()
    )
    weights = {row.user_id: row.weight for row in top_rows}
    total_weight = weights.pop(None, 0)
    return list(weights), total_weight


def by_user(
    actions: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    min_heavy_rows: int = MIN_HEAVY_ROWS,
    row_weight: int | str = 1,
    gather: bool = True,
) -> DataFrame:
    """Apply ``transform``, a chain of aggregations grouped by ``user_id``, with skew handling.

    Such a chain explodes rows by window and cutoff and widens them, so shuffling between its steps
    moves many times the input size. Instead, regular users' narrow rows are shuffled once and the
    whole chain runs within their partition. The same shuffle distributes heavy users' rows across
    partitions using placeholder IDs. Those rows are partially aggregated before each later
    shuffle, which greatly reduces their volume. ``actions`` is scanned twice: once to count rows
    and once for the initial shuffle. ``user_id`` must not be null.

    The count also sets the number of partitions, so a larger log means more tasks, not larger ones.

    Args:
        row_weight: Each row's contribution to task size, as a number or a SQL expression, such as
            the number of copies that ``transform`` makes of it.
        gather: Whether to partition the result by user, ready for a join. Disable it if
            ``transform`` returns many rows per heavy user.
    """
    heavy_user_ids, total_weight = _find_heavy_users_and_total(
        actions, min_heavy_rows, row_weight
    )

    def repartition_by_user(rows: DataFrame) -> DataFrame:
        return repartition_by_row_count(rows, ["user_id"], total_weight)

    # Sorting by user improves memory locality in the aggregations' hash tables.
    if not heavy_user_ids:
        return transform(repartition_by_user(actions).sortWithinPartitions("user_id"))

    is_heavy = expr(
        f"user_id IN ({', '.join(f'{user_id}L' for user_id in heavy_user_ids)})"
    )
    placeholder_id = pmod(xxhash64(*actions.columns), lit(PLACEHOLDER_IDS))
    salted_df = actions.withColumns(
        {
            "heavy_id": when(is_heavy, col("user_id")),
            "user_id": when(is_heavy, placeholder_id).otherwise(col("user_id")),
        }
    )
    # Block predicate pushdown of the filters below, which would give each branch its own scan.
    shuffled_df = repartition_by_user(salted_df).select(
        *actions.columns, with_optimizer_barrier("heavy_id")
    )
    regular_df = shuffled_df.filter("heavy_id IS NULL").sortWithinPartitions("user_id")
    heavy_df = shuffled_df.filter("heavy_id IS NOT NULL").withColumn(
        "user_id", col("heavy_id")
    )
    heavy_result_df = transform(heavy_df.drop("heavy_id"))
    return transform(regular_df.drop("heavy_id")).unionByName(
        repartition_by_user(heavy_result_df) if gather else heavy_result_df
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str | None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` table with one row per join key.

    The lookup is broadcast if its estimated size is within ``BROADCAST_BYTES``. Otherwise ``rows``
    is salted by its ``spread_by`` column, and each lookup row is replicated for the salts in use.
    If no key can be hot, pass None for ``spread_by`` to join a large lookup without salting.
    """
    lookup = materialize(lookup)
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(on), how)
    if spread_by is None:
        return rows.join(lookup.hint("merge"), list(on), how)
    salted_df = rows.withColumn(
        "salt", expr(f"pmod(xxhash64({spread_by}), {SALT_BUCKETS})")
    )
    salted_lookup_df = (
        salted_df.select(*on, "salt").distinct().join(lookup.hint("merge"), list(on))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )
