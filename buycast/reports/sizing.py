"""Low-cost estimates for sizing jobs. Fixed-size sketches are shuffled instead of raw IDs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from buycast.functions.columns import array_sql, inline_rows, to_aliased_columns
from buycast.functions.time import Period, date_literal
from buycast.operators.slices import filter_by_period

# 2^14 retained hashes give a standard error of 0.8%, and exact counts below that many users.
SKETCH_LOG_SIZE = 14
# Counts are overestimated by at most 0.03% of all rows when this many IDs are tracked.
MAX_TRACKED_IDS = 10_000
# Per-partition sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 64


def estimate_candidate_counts(
    actions_df: DataFrame, first: date, last: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Count actions exactly and estimate distinct users per category, daily cutoff and lookback.

    One sketch is built per day, and the sketches are unioned per window. A theta sketch depends
    only on the set of users, so row order and duplicates do not affect it.
    """
    period = Period(Period.days_before(first, max(lookbacks)).start, last)
    daily_sketches_df = (
        filter_by_period(actions_df, period)
        .filter("user_id IS NOT NULL AND cate IS NOT NULL")
        .groupBy("cate", *to_aliased_columns(day="date(action_time)"))
        .agg(
            *to_aliased_columns(
                n_actions="count(*)",
                users=f"theta_sketch_agg(user_id, {SKETCH_LOG_SIZE})",
            )
        )
    )
    approx_users_expr = (
        f"theta_sketch_estimate(theta_union_agg(users, {SKETCH_LOG_SIZE}))"
    )
    return (
        daily_sketches_df.withColumn(
            "lookback_days", expr(f"explode({array_sql(lookbacks)})")
        )
        .withColumn("cutoff", expr("explode(sequence(day + 1, day + lookback_days))"))
        .filter(f"cutoff BETWEEN {date_literal(first)} AND {date_literal(last)}")
        .groupBy("cate", "cutoff", "lookback_days")
        .agg(
            *to_aliased_columns(
                n_actions="sum(n_actions)", approx_users=approx_users_expr
            )
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.004
) -> DataFrame:
    """Return the IDs estimated to make up at least ``min_share`` of each column's non-null rows."""
    unpivot_expr = inline_rows(
        {"key_name": repr(name), "key_value": f"bigint({name})"} for name in columns
    )
    merged_sketch_expr = f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS})"
    top_k_expr = f"approx_top_k_estimate({merged_sketch_expr}, {int(2 / min_share)})"
    return (
        df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .select("merge_group", unpivot_expr)
        .filter("key_value IS NOT NULL")
        .groupBy("key_name", "merge_group")
        .agg(
            *to_aliased_columns(
                n_rows="count(*)",
                sketch=f"approx_top_k_accumulate(key_value, {MAX_TRACKED_IDS})",
            )
        )
        .groupBy("key_name")
        .agg(*to_aliased_columns(total_rows="sum(n_rows)", top=top_k_expr))
        .selectExpr("key_name", "inline(top) AS (key_value, approx_rows)", "total_rows")
        .filter(f"approx_rows >= {min_share} * total_rows")
    )
