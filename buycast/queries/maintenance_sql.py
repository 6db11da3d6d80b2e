"""Reference SQL that fully recomputes the incrementally maintained tables."""

from buycast.queries.features_sql import (
    KEYS,
    user_aggregates_sql,
    prefix_features_sql,
    cumulative_features_sql,
    window_actions_sql,
)
from buycast.queries.shop_sql import (
    ACTIVE_DAYS,
    BUY_DAYS,
    LAST_BUY,
    TYPE_COUNTS,
    cutoffs,
    daily_cutoffs_sql,
    hours,
)

_DAILY_CUTOFFS = daily_cutoffs_sql("2016-04-04", "2016-04-16")
_ACTIVE_LAST = hours("max(action_time)", "cutoff")
_LOOKBACK_AGGREGATES = (
    f"{TYPE_COUNTS}, {ACTIVE_DAYS} AS active_days, {BUY_DAYS} AS buy_days"
)
_RECENCY_FEATURES = (
    f"{_ACTIVE_LAST} AS active_last, {hours(LAST_BUY, 'cutoff')} AS buy_last"
)

DAILY_SNAPSHOTS = f"""
SELECT * EXCLUDE (cate)
FROM {user_aggregates_sql(window_actions_sql(_DAILY_CUTOFFS, "30 DAY"), _LOOKBACK_AGGREGATES)}
LEFT JOIN {user_aggregates_sql(window_actions_sql(_DAILY_CUTOFFS, None), _RECENCY_FEATURES)} USING ({KEYS})
"""

COUNTS_PER_DATE_USER_AND_CATEGORY = f"""
SELECT action_time::DATE AS action_date, user_id, cate, count(*) AS n_actions, {TYPE_COUNTS},
       max(received_at) AS last_received_at
FROM user_actions WHERE user_id IS NOT NULL AND action_time IS NOT NULL AND cate IS NOT NULL
GROUP BY ALL
"""

CUMULATIVE_FEATURES_AT_FORECAST = f"""
SELECT * EXCLUDE (cutoff, cate)
FROM {prefix_features_sql(cumulative_features_sql(window_actions_sql(cutoffs("2016-04-16"), None)), "user_")}
"""


def _snapshot_sql(prefix: str) -> str:
    return f"""SELECT user_id, count(*) AS {prefix}_actions,
        count(*) FILTER (action_type = 4) AS {prefix}_buys,
        {ACTIVE_DAYS} AS {prefix}_active_days, {_ACTIVE_LAST} AS {prefix}_active_last FROM lookback"""


USERS_CHANGED_BY_LATE_ROWS = f"""
WITH lookback AS {window_actions_sql(cutoffs("2016-04-11"), "30 DAY")},
as_known AS ({_snapshot_sql("old")} WHERE received_at < cutoff GROUP BY user_id, cutoff),
repaired AS ({_snapshot_sql("new")} GROUP BY user_id, cutoff HAVING max(received_at) >= cutoff)
SELECT user_id, if(old_actions IS NULL, 'inserted', 'updated') AS change_kind,
       as_known.* EXCLUDE (user_id), repaired.* EXCLUDE (user_id)
FROM repaired LEFT JOIN as_known USING (user_id)
"""
