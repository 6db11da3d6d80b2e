"""Reference SQL that computes the final results of the streaming queries over the full log."""

from buycast.queries.shop_sql import (
    ACTIVE_DAYS,
    ACTIVE_HOURS,
    BUY_DAYS,
    F11,
    LAST_BUY,
    TARGET_ACTIONS,
    TYPE_COUNTS,
    candidates,
    cutoffs,
)

_IN_HISTORY_PERIOD = "action_time >= '2016-02-01' AND action_time < '2016-04-16'"

TARGET_CATEGORY_ACTIONS = """
SELECT user_id, sku_id, action_time, action_type, received_at FROM user_actions WHERE cate = 8
"""

ON_TIME_COUNTS_PER_DAY = f"""
SELECT action_time::DATE AS action_date, user_id, count(*) AS n_actions, {TYPE_COUNTS}
FROM {TARGET_ACTIONS} WHERE received_at BETWEEN action_time AND action_time + INTERVAL 48 HOUR
GROUP BY ALL
"""

COUNTS_PER_SLIDING_WINDOW = f"""
SELECT time_bucket(INTERVAL 4 HOUR, action_time) + to_hours(ahead) AS window_end, user_id,
       {TYPE_COUNTS}, {ACTIVE_HOURS} AS active_hours
FROM (SELECT *, unnest([4, 8, 12, 16]) AS ahead FROM {TARGET_ACTIONS} WHERE {_IN_HISTORY_PERIOD})
GROUP BY ALL
"""

STATE_PER_USER = f"""
SELECT * FROM (
    SELECT user_id, {ACTIVE_DAYS} AS all_active_days, max(action_time) AS all_last_action
    FROM user_actions WHERE user_id IS NOT NULL AND {_IN_HISTORY_PERIOD} GROUP BY ALL
) LEFT JOIN (
    SELECT user_id, {TYPE_COUNTS}, {ACTIVE_DAYS} AS active_days, max(action_time) AS last_action,
           {BUY_DAYS} AS buy_days, {LAST_BUY} AS last_buy
    FROM {TARGET_ACTIONS} WHERE {_IN_HISTORY_PERIOD} GROUP BY ALL
) USING (user_id)
"""

LABELS_OF_DAILY_ACTIVE_USERS = f"""
WITH active AS (
    SELECT DISTINCT action_time::DATE + 1 AS cutoff, user_id
    FROM {TARGET_ACTIONS} WHERE {_IN_HISTORY_PERIOD}
)
SELECT cutoff, active.user_id, min(action_time) AS first_buy, (first_buy IS NOT NULL)::INT AS label
FROM active LEFT JOIN {TARGET_ACTIONS} a ON a.user_id = active.user_id AND action_type = 4
    AND action_time >= cutoff AND action_time < cutoff + 5
GROUP BY cutoff, active.user_id
"""

LIST_METRICS_PER_HOUR = f"""
WITH listed AS (FROM {candidates(cutoffs("2016-04-09"))} WHERE place <= 710),
purchases AS (FROM {TARGET_ACTIONS} WHERE action_type = 4 AND action_time >= '2016-04-09'),
counts AS (
    SELECT hours_elapsed, (SELECT count(*) FROM listed) AS n_predicted,
           count(DISTINCT purchases.user_id) AS n_truth, count(DISTINCT listed.user_id) AS hits
    FROM (SELECT unnest(range(1, 121))::INT AS hours_elapsed)
    LEFT JOIN purchases ON action_time < TIMESTAMP '2016-04-09' + to_hours(hours_elapsed)
    LEFT JOIN listed ON listed.user_id = purchases.user_id
    GROUP BY hours_elapsed
)
SELECT *, {F11} AS f11 FROM counts
"""
