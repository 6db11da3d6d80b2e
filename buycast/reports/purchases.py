"""Purchase behaviour reports used to choose the lookback, feature windows and horizon."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buycast.functions.columns import inline_rows, to_aliased_columns
from buycast.functions.rates import f11, share
from buycast.functions.time import Period, date_range, hours_between
from buycast.operators.candidates import (
    buyers,
    build_daily_candidates,
    label,
    positive_weight,
    compute_baseline_scores,
)
from buycast.operators.frames import fill_missing_keys
from buycast.operators.profiles import profile_code_sql
from buycast.operators.slices import filter_by_period, filter_target_actions
from buycast.operators.tallies import conversion_ratio_exprs, type_count_exprs
from buycast.settings import Task

_USER_PRODUCT_KEYS = ["cate", "sku_id", "user_id"]


def compute_lookback_coverage(
    actions_df: DataFrame, cutoff: date, lookbacks: Sequence[int], task: Task = Task()
) -> DataFrame:
    """Compute the candidate count and maximum achievable recall and F11 per lookback in days."""
    longest_lookback = Period.days_before(cutoff, max(lookbacks))
    last_action_expr = f"max(if({longest_lookback.holds()}, action_time, NULL))"
    candidate_predicates = {
        days: Period.days_before(cutoff, days).holds("last_action")
        for days in lookbacks
    }
    counts_expr = inline_rows(
        {
            "lookback_days": days,
            "n_candidates": f"count_if({is_candidate})",
            "n_truth": "count_if(label = 1)",
            "n_covered": f"count_if(label = 1 AND {is_candidate})",
        }
        for days, is_candidate in candidate_predicates.items()
    )
    upper_bounds = to_aliased_columns(
        max_recall=share("n_covered", "n_truth"), max_f11=f11("n_covered", "n_covered")
    )
    return (
        filter_target_actions(
            actions_df, Period.covering([longest_lookback, task.horizon(cutoff)]), task
        )
        .groupBy(*task.keys)
        .agg(
            *to_aliased_columns(last_action=last_action_expr, label=label(cutoff, task))
        )
        .agg(counts_expr)
        .select("*", *upper_bounds)
    )


def compute_label_balance(
    actions_df: DataFrame, first: date, last: date, task: Task = Task()
) -> DataFrame:
    """Compute candidate and buyer counts and the positive class weight for each daily cutoff."""
    cutoffs = date_range(first, last)
    candidates_df = build_daily_candidates(actions_df, first, last, task).select(
        "cutoff", "label"
    )
    buyers_df = buyers(actions_df, cutoffs, task).select("cutoff", "n_purchases")
    counts_df = (
        candidates_df.unionByName(buyers_df, allowMissingColumns=True)
        .groupBy("cutoff")
        .agg(
            *to_aliased_columns(
                n_candidates="count(label)",
                n_buyers="count(n_purchases)",
                n_purchases="sum(n_purchases)",
                n_positive="count_if(label = 1)",
                n_negative="count_if(label = 0)",
            )
        )
    )
    counts_df = fill_missing_keys(counts_df, "cutoff", cutoffs).fillna(0)
    return counts_df.withColumn("pos_weight", expr(positive_weight()))


def compute_purchase_rate_by_profile(
    actions_df: DataFrame, profiles_df: DataFrame, cutoff: date, task: Task = Task()
) -> DataFrame:
    """Compute the candidates' purchase rate for every combination of age, sex and level.

    Missing or unrecognized values are labelled ``unknown``, and rolled-up dimensions ``all``.
    """
    dimensions = {"age_group": "age", "sex_group": "sex", "level_group": "user_lv_cd"}
    dimension_exprs = {
        dimension: f"coalesce(string({profile_code_sql(field)}), 'unknown')"
        for dimension, field in dimensions.items()
    }
    return (
        compute_baseline_scores(actions_df, [cutoff], task)
        .filter("is_candidate")
        .join(profiles_df, "user_id", "left")
        .groupBy(*to_aliased_columns(**dimension_exprs))
        .agg(*to_aliased_columns(users="count(*)", buyers="sum(label)"))
        .cube(*dimensions)
        .agg(*to_aliased_columns(n_users="sum(users)", n_buyers="sum(buyers)"))
        .withColumn("buy_rate", expr("n_buyers / n_users"))
        .fillna("all")
    )


def compute_purchase_rate_by_recency(
    actions_df: DataFrame, first: date, last: date, task: Task = Task()
) -> DataFrame:
    """Compute the purchase rate by days inactive and prior purchase, pooled over daily cutoffs."""
    return (
        build_daily_candidates(actions_df, first, last, task)
        .groupBy("idle_days", "bought_before")
        .agg(
            *to_aliased_columns(
                n_cases="count(*)", n_positive="sum(label)", buy_rate="avg(label)"
            )
        )
    )


def compute_product_conversion(
    actions_df: DataFrame, period: Period, task: Task = Task()
) -> DataFrame:
    """Compute user, buyer and action type counts and conversion ratios per category and product."""
    return (
        filter_by_period(actions_df, period)
        .dropna(subset=_USER_PRODUCT_KEYS)
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(*to_aliased_columns(**type_count_exprs(task)))
        .groupBy("cate", "sku_id")
        .agg(
            *to_aliased_columns(
                n_users="count(*)", n_buyers=f"count_if({task.purchase_count_name} > 0)"
            ),
            *to_aliased_columns(**{name: f"sum({name})" for name in task.count_names}),
        )
        .select("*", *to_aliased_columns(**conversion_ratio_exprs(task)))
    )


def compute_time_to_purchase(
    actions_df: DataFrame, period: Period, task: Task = Task()
) -> DataFrame:
    """Summarize, per category, the whole hours from a user's first action on a product to purchase.

    The quantiles are exact. They are computed from a histogram with at most one row per category
    and hour of the period.
    """
    first_purchase_expr = f"min(if({task.is_purchase}, action_time, NULL))"
    histogram_df = (
        filter_by_period(actions_df, period)
        .dropna(subset=_USER_PRODUCT_KEYS)
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            *to_aliased_columns(
                wait=hours_between("min(action_time)", first_purchase_expr)
            )
        )
        .filter("wait IS NOT NULL")
        .groupBy("cate", "wait")
        .agg(*to_aliased_columns(cases="count(*)"))
        .selectExpr(
            "*",
            "sum(cases) OVER (PARTITION BY cate ORDER BY wait) AS so_far",
            "sum(cases) OVER (PARTITION BY cate) AS total",
        )
    )
    horizon_share_expr = (
        f"sum(if(wait < {24 * task.horizon_days}, cases, 0)) / sum(cases)"
    )
    return histogram_df.groupBy("cate").agg(
        *to_aliased_columns(
            n_cases="sum(cases)",
            mean_hours="sum(wait * cases) / sum(cases)",
            median_hours="min(wait) FILTER (WHERE 2 * so_far >= total)",
            p90_hours="min(wait) FILTER (WHERE 10 * so_far >= 9 * total)",
            **{f"share_{task.horizon_days}d": horizon_share_expr},
        )
    )
