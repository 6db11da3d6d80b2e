"""Reference SQL for the dataset queries. Candidates are left-joined to each feature block."""

from buycast.queries import features_sql as blocks
from buycast.queries.shop_sql import (
    TARGET_ACTIONS,
    TYPE_COUNTS,
    buyers,
    candidates,
    cutoffs,
    hours,
)

_ALL_CATEGORY_ACTIONS = (
    "(FROM user_actions WHERE user_id IS NOT NULL AND cate IS NOT NULL)"
)
_FEATURE_ARRAY = (
    "[*COLUMNS(* EXCLUDE (cutoff, cate, user_id, label))]::DOUBLE[] AS features"
)


def named_features_sql(cutoffs_sql: str, actions_sql: str = TARGET_ACTIONS) -> str:
    """Build SQL selecting ``cutoff, cate, user_id``, the 206 named features, and ``label``."""

    def window_sql(interval: str | None) -> str:
        return blocks.window_actions_sql(cutoffs_sql, interval, actions_sql)

    def left_join_sql(block: str, prefix: str) -> str:
        return f"LEFT JOIN {blocks.prefix_features_sql(block, prefix)} USING ({blocks.KEYS})"

    joins = [left_join_sql(blocks.last_day(window_sql("1 DAY")), "1_day_user_")]
    for days in blocks.DAY_WINDOWS:
        window, prefix = window_sql(f"{days} DAY"), f"{days}_day_user_"
        joins.append(
            left_join_sql(blocks.user_aggregates_sql(window, TYPE_COUNTS), prefix)
        )
        if days in blocks.ITEM_WINDOWS:
            joins.append(left_join_sql(blocks.product_statistics_sql(window), prefix))
        joins.append(left_join_sql(blocks.distinct_days_sql(window), prefix))
    for n in blocks.HOUR_WINDOWS:
        joins.append(
            left_join_sql(
                blocks.counts_and_active_hours_sql(window_sql(f"{n} HOUR")),
                f"{n}_h_user_",
            )
        )
    return f"""(
    SELECT * REPLACE (coalesce(label, 0) AS label)
    FROM (SELECT DISTINCT {blocks.KEYS} FROM {window_sql("30 DAY")})
    {" ".join(joins)}
    LEFT JOIN (SELECT * EXCLUDE (sex_0, sex_1, sex_2) FROM ({blocks.PROFILE_INDICATORS}))
        USING (user_id)
    {left_join_sql(blocks.cumulative_features_sql(window_sql(None)), "user_")}
    LEFT JOIN {blocks.all_category_features_sql(cutoffs_sql)} USING (cutoff, user_id)
    LEFT JOIN (
        SELECT DISTINCT {blocks.KEYS}, 1 AS label
        FROM {cutoffs_sql} JOIN {actions_sql} ON action_time >= cutoff AND action_time < cutoff + 5
        WHERE action_type = 4
    ) USING ({blocks.KEYS}))"""


TRAINING_SET = f"SELECT user_id, {_FEATURE_ARRAY}, label FROM {named_features_sql(cutoffs('2016-04-11'))}"

SCORING_SET = (
    f"SELECT user_id, {_FEATURE_ARRAY} FROM {named_features_sql(cutoffs('2016-04-16'))}"
)

STACKED_TRAINING_SETS = f"""
SELECT cutoff, user_id, {_FEATURE_ARRAY}, label
FROM {named_features_sql(cutoffs("2016-03-20", "2016-03-25", "2016-03-30", "2016-04-04"))}
"""

TRAINING_SET_PER_CATEGORY = f"""
SELECT cate, user_id, {_FEATURE_ARRAY}, label FROM {named_features_sql(cutoffs("2016-04-11"), _ALL_CATEGORY_ACTIONS)}
"""

CANDIDATES_PER_CUTOFF = f"""
SELECT cutoff, user_id
FROM {candidates(cutoffs("2016-04-04", "2016-04-09", "2016-04-11", "2016-04-16"))}
"""

BUYERS_PER_CUTOFF = f"""
SELECT cutoff, user_id, 1 AS label FROM {buyers(cutoffs("2016-04-04", "2016-04-11"))}
"""

WEIGHTED_CANDIDATES = f"""
SELECT cutoff, user_id, label, count(*) OVER (PARTITION BY cutoff, label) AS class_size,
       if(label = 0, 1, count(*) FILTER (label = 0) OVER (PARTITION BY cutoff) / 16 / class_size)
           AS weight
FROM {candidates(cutoffs("2016-04-04", "2016-04-11"))}
"""

_HORIZON_LABELS = ", ".join(
    f"(count(*) FILTER (action_time < cutoff + {days}) > 0)::INT AS label_{days}"
    for days in (1, 3, 5, 7, 10)
)

LABELS_PER_HORIZON = f"""
SELECT c.user_id, {_HORIZON_LABELS}, {hours("cutoff", "min(action_time)")} AS hours_to_buy
FROM {candidates(cutoffs("2016-04-09"))} c
LEFT JOIN {TARGET_ACTIONS} a ON a.user_id = c.user_id AND action_type = 4
    AND action_time >= cutoff AND action_time < cutoff + 10
GROUP BY c.user_id, cutoff
"""

PURCHASES_PER_WINDOW = f"""
SELECT cutoff AS window_start, cutoff + 5 AS window_end, user_id
FROM {cutoffs("2016-04-04", "2016-04-09", "2016-04-11")}
JOIN {TARGET_ACTIONS} ON action_time >= cutoff AND action_time < cutoff + 5
WHERE action_type = 4
"""

_EVENT_COUNTS = ", ".join(
    f"count(*) FILTER (event_type = '{event_type}') AS n_{event_type}"
    for event_type in ("view", "click", "signup", "error", "purchase")
)

COMPACT_EVENT_TRAINING_SET = f"""
WITH active AS (
    SELECT user_id, {hours("max(ts)", "DATE '2024-01-21'")} AS active_last FROM events
    WHERE user_id IS NOT NULL AND ts >= '2023-12-22' AND ts < '2024-01-21' GROUP BY ALL
), recent AS (
    SELECT user_id, {_EVENT_COUNTS}, count(DISTINCT ts::DATE) AS active_days,
           nullif(count(DISTINCT ts::DATE) FILTER (event_type = 'purchase'), 0) AS buy_days
    FROM events WHERE ts >= '2024-01-14' AND ts < '2024-01-21' GROUP BY ALL
), bought AS (
    SELECT DISTINCT user_id, 1 AS label FROM events
    WHERE event_type = 'purchase' AND ts >= '2024-01-21' AND ts < '2024-01-26'
)
SELECT user_id, recent.* EXCLUDE (user_id), active_last, coalesce(label, 0) AS label
FROM active LEFT JOIN recent USING (user_id) LEFT JOIN bought USING (user_id)
"""
