"""Exact ranks, running totals and top-k selection without sorting a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    desc,
    expr,
    row_number,
    spark_partition_id,
)

from buycast.functions.columns import to_aliased_columns
from buycast.operators.skew import estimate_partition_count
from buycast.sources.scratch import materialize

_CARRY_SQL_TEMPLATES = {
    "sum": "{own} + coalesce({carried}, 0)",
    "max": "greatest({own}, {carried})",
}


def ranking_order(score: str) -> list[Column]:
    """Return the sort order for all rankings: score descending, then ``user_id`` ascending."""
    return [desc(score), asc("user_id")]


def with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima of SQL expressions within each group.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    on ``by`` and ``order``, each partition is aggregated independently, and the group's totals from
    earlier partitions are carried over. Only a partition's last group can continue in the next,
    so there is one carry-over row per partition, which bounds the broadcast size. The partitions
    are checkpointed so that both passes see the same boundaries, even after an executor is lost.

    The ``by`` columns and the summed expressions must not be null.
    """
    agg_specs = {name: ("sum", sql) for name, sql in (sums or {}).items()}
    agg_specs |= {name: ("max", sql) for name, sql in (maxima or {}).items()}
    partitioned_df, n_partitions = _range_partition(rows, [*by, *order])

    running_window = (
        Window.partitionBy("slice_id", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals, global_totals = {}, {}
    for name, (fn, sql) in agg_specs.items():
        local_totals[f"own_{name}"] = expr(f"{fn}({sql})").over(running_window)
        global_totals[name] = _CARRY_SQL_TEMPLATES[fn].format(
            own=f"own_{name}", carried=f"carried_{name}"
        )
    # The window's default hash partitioning would put several ranges in one shuffle partition.
    return (
        partitioned_df.repartitionById(n_partitions, "slice_id")
        .withColumns(local_totals)
        .join(
            broadcast(_carried(partitioned_df, by, agg_specs)),
            ["slice_id", *by],
            "left",
        )
        .select(*rows.columns, *to_aliased_columns(**global_totals))
    )


def _range_partition(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the checkpointed, range-partitioned rows with ``slice_id``, and the partition count.

    Rows are counted from the checkpoint to avoid recomputing them. If the session's default
    partition count is too low, they are repartitioned so that it scales with the row count.
    """

    def materialize_with_partition_id(df: DataFrame) -> DataFrame:
        return materialize(df.withColumn("slice_id", spark_partition_id()))

    partitioned_df = materialize_with_partition_id(rows.repartitionByRange(*order))
    n_rows, n_partitions = partitioned_df.selectExpr(
        "count(*)", "coalesce(max(slice_id), 0) + 1"
    ).first()
    n_required = estimate_partition_count(n_rows)
    if n_required <= n_partitions:
        return partitioned_df, n_partitions
    return (
        materialize_with_partition_id(
            partitioned_df.repartitionByRange(n_required, *order)
        ),
        n_required,
    )


def _carried(
    partitioned_df: DataFrame,
    by: Sequence[str],
    agg_specs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Return, for each partition, the running totals of the previous partition's last group."""
    aggregates = to_aliased_columns(
        **{name: f"{fn}({sql})" for name, (fn, sql) in agg_specs.items()}
    )
    totals_df = partitioned_df.groupBy("slice_id", *by).agg(*aggregates)
    if by:
        last_group = f"max(struct({', '.join([*by, *agg_specs])}))"
        totals_df = (
            totals_df.groupBy("slice_id")
            .agg(*to_aliased_columns(tail=last_group))
            .select("slice_id", "tail.*")
        )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    return totals_df.selectExpr(
        "lead(slice_id) OVER (ORDER BY slice_id) AS slice_id",
        *by,
        *(
            f"{fn}({name}) OVER ({partition_clause} ORDER BY slice_id) AS carried_{name}"
            for name, (fn, _) in agg_specs.items()
        ),
    )


def with_ranks(scores: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Add each user's 1-based rank within their group as ``place``."""
    return with_running_totals(scores, ranking_order(score), by, sums={"place": "1L"})


def select_top_k(
    scores: DataFrame, score: str, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``size`` users of each group, with their rank in ``place``.

    Each task emits only its local top rows. For grouped data, Spark applies this optimization only
    up to a configured limit, above which this function falls back to distributed ranking.
    """
    order = ranking_order(score)
    pruning_limit = scores.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if not by:
        scores = scores.orderBy(*order).limit(size)
    elif size > int(pruning_limit):
        return with_ranks(scores, score, by).filter(f"place <= {size}")
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_k_df = scores.withColumn("place", rank).filter(f"place <= {size}")
    return top_k_df.withColumn("place", expr("bigint(place)"))
