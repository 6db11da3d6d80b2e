"""Reference SQL for the feature queries, using one simple aggregation per window.

The aggregation helpers take a window's rows, including ``cutoff``, and group them by ``KEYS``.
"""

from buycast.operators.profiles import AGE_BANDS
from buycast.queries.shop_sql import (
    ACTION_TYPES,
    ACTIVE_DAYS,
    ACTIVE_HOURS,
    BUY_DAYS,
    LAST_BUY,
    TARGET_ACTIONS,
    TYPE_COUNTS,
    cutoffs,
    hours,
    conversion_ratios_sql,
)

KEYS = "cutoff, cate, user_id"
DAY_WINDOWS = (2, 3, 5, 7, 10, 15, 21, 30)
HOUR_WINDOWS = (4, 8, 16)
ITEM_WINDOWS = (5, 30)


def window_actions_sql(
    cutoffs_sql: str, interval: str | None, actions: str = TARGET_ACTIONS
) -> str:
    """Build SQL for the actions within ``interval`` before each cutoff (full history if None)."""
    start = f"cutoff - INTERVAL {interval}" if interval else "DATE '2016-02-01'"
    return f"(FROM {cutoffs_sql} JOIN {actions} ON action_time >= {start} AND action_time < cutoff)"


def user_aggregates_sql(source_sql: str, aggregates: str) -> str:
    return f"(SELECT {KEYS}, {aggregates} FROM {source_sql} GROUP BY {KEYS})"


def last_day(source_sql: str) -> str:
    product_count = "nullif(count(DISTINCT sku_id), 0) AS product_nums"
    return user_aggregates_sql(
        source_sql, f"{TYPE_COUNTS}, {ACTIVE_HOURS} AS active_hours, {product_count}"
    )


def counts_and_active_hours_sql(source_sql: str) -> str:
    return user_aggregates_sql(
        source_sql, f"{TYPE_COUNTS}, {ACTIVE_HOURS} AS active_hours"
    )


def distinct_days_sql(source_sql: str) -> str:
    return user_aggregates_sql(
        source_sql, f"{ACTIVE_DAYS} AS active_days, {BUY_DAYS} AS buy_days"
    )


def product_counts_sql(source_sql: str) -> str:
    return f"""(
    SELECT {KEYS}, sku_id, {TYPE_COUNTS},
           count(*) FILTER (action_type BETWEEN 1 AND 6) AS action_sum
    FROM {source_sql} WHERE sku_id IS NOT NULL GROUP BY ALL)"""


def product_statistics_sql(source_sql: str) -> str:
    statistics = ", ".join(
        f"{agg_func}(action_{suffix}) AS action_{suffix}_{agg_func[:3]}"
        for agg_func in ("avg", "max", "min", "var_samp")
        for suffix in (*ACTION_TYPES, "sum")
    )
    return user_aggregates_sql(
        product_counts_sql(source_sql), f"count(*) AS n_skus, {statistics}"
    )


def cumulative_features_sql(source_sql: str) -> str:
    aggregates = f"""{TYPE_COUNTS}, {conversion_ratios_sql("action")},
        {ACTIVE_DAYS} AS active_days, {BUY_DAYS} AS buy_days,
        {hours("max(action_time)", "cutoff")} AS active_last,
        {hours(LAST_BUY, "cutoff")} AS buy_last"""
    return f"""(SELECT * EXCLUDE (n_skus)
    FROM {user_aggregates_sql(source_sql, aggregates)} LEFT JOIN {product_statistics_sql(source_sql)} USING ({KEYS}))"""


def all_category_features_sql(cutoffs_sql: str) -> str:
    return f"""(
    SELECT cutoff, user_id, {ACTIVE_DAYS} AS user_all_cate_active_days,
           {BUY_DAYS} AS user_all_cate_buy_days,
           {hours("max(action_time)", "cutoff")} AS user_all_cate_active_last
    FROM {window_actions_sql(cutoffs_sql, None, "user_actions")} WHERE user_id IS NOT NULL
    GROUP BY cutoff, user_id)"""


def prefix_features_sql(block_sql: str, prefix: str) -> str:
    """Build SQL that adds ``prefix`` to the feature column names of a feature block."""
    feature_columns = r"COLUMNS('^(action|active|buy|product)_.*')"
    return rf"""(SELECT {KEYS}, {feature_columns} AS "{prefix}\0" FROM {block_sql})"""


_CUTOFF = cutoffs("2016-04-11")


def _union_windows_sql(window_column: str, sql_by_window: dict[int, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT user_id, {length} AS {window_column}, * EXCLUDE ({KEYS}) FROM {block_sql}"
        for length, block_sql in sql_by_window.items()
    )


def _one_hot_sql(column: str, values_by_code: dict[int, object]) -> str:
    return ", ".join(
        f"coalesce({column} = {value!r}, false)::INT AS {column}_{code}"
        for code, value in values_by_code.items()
    )


PROFILE_INDICATORS = f"""
SELECT user_id, {_one_hot_sql("age", dict(enumerate(AGE_BANDS)))},
       {_one_hot_sql("sex", {n: n for n in range(3)})},
       {_one_hot_sql("user_lv_cd", {n: n for n in range(1, 6)})}
FROM user_profiles
"""

CUMULATIVE_FEATURES = f"""
SELECT * EXCLUDE (cutoff, cate) FROM {prefix_features_sql(cumulative_features_sql(window_actions_sql(_CUTOFF, None)), "user_")}
"""

ALL_CATEGORY_FEATURES = (
    f"SELECT * EXCLUDE (cutoff) FROM {all_category_features_sql(_CUTOFF)}"
)

LAST_DAY_FEATURES = f"""
SELECT * EXCLUDE (cutoff, cate)
FROM {prefix_features_sql(last_day(window_actions_sql(_CUTOFF, "1 DAY")), "1_day_user_")}
"""

DAY_WINDOW_FEATURES = _union_windows_sql(
    "window_days",
    {
        days: user_aggregates_sql(
            window_actions_sql(_CUTOFF, f"{days} DAY"),
            f"{TYPE_COUNTS}, {ACTIVE_DAYS} AS active_days, {BUY_DAYS} AS buy_days",
        )
        for days in DAY_WINDOWS
    },
)

HOUR_WINDOW_FEATURES = _union_windows_sql(
    "window_hours",
    {
        n: counts_and_active_hours_sql(window_actions_sql(_CUTOFF, f"{n} HOUR"))
        for n in HOUR_WINDOWS
    },
)

PRODUCT_STATISTICS_PER_WINDOW = _union_windows_sql(
    "window_days",
    {
        n: product_statistics_sql(window_actions_sql(_CUTOFF, f"{n} DAY"))
        for n in ITEM_WINDOWS
    },
)

COUNTS_PER_USER_AND_PRODUCT = f"""
SELECT * EXCLUDE (cutoff, cate) FROM {product_counts_sql(window_actions_sql(_CUTOFF, None))}
"""

LATEST_ACTION_AND_PURCHASE = f"""
SELECT user_id, kind, action_time, sku_id, action_type,
       {hours("action_time", "cutoff")} AS hours_ago
FROM {window_actions_sql(_CUTOFF, None)}
JOIN (VALUES ('action'), ('purchase')) kinds(kind) ON kind = 'action' OR action_type = 4
QUALIFY row_number() OVER (
    PARTITION BY user_id, kind
    ORDER BY action_time DESC, sku_id NULLS LAST, action_type NULLS LAST) = 1
"""

FEATURES_AT_EACH_PURCHASE = f"""
WITH purchases AS (
    SELECT user_id, action_time AS purchase_time, count(*) AS n_purchases
    FROM {TARGET_ACTIONS} WHERE action_type = 4 GROUP BY ALL
)
SELECT p.user_id, purchase_time, n_purchases,
       count(*) FILTER (action_time >= purchase_time - INTERVAL 4 HOUR) AS actions_4h,
       count(*) FILTER (action_time >= purchase_time - INTERVAL 1 DAY) AS actions_1d,
       count(*) FILTER (action_time >= purchase_time - INTERVAL 5 DAY) AS actions_5d,
       count(*) FILTER (action_time >= purchase_time - INTERVAL 30 DAY) AS actions_30d,
       {hours("max(action_time)", "purchase_time")} AS active_last,
       {hours(LAST_BUY, "purchase_time")} AS buy_last
FROM purchases p
LEFT JOIN {TARGET_ACTIONS} a ON a.user_id = p.user_id AND action_time < purchase_time
GROUP BY p.user_id, purchase_time, n_purchases
"""
