"""Reference SQL for the exploration queries, with exact results for the approximate queries."""

from buycast.operators.profiles import AGE_BANDS
from buycast.queries.shop_sql import (
    TARGET_ACTIONS,
    TYPE_COUNTS,
    buyers,
    candidates,
    cutoffs,
    daily_cutoffs_sql,
    hours,
    conversion_ratios_sql,
)

_DAILY_CUTOFFS = daily_cutoffs_sql("2016-03-02", "2016-04-16")

COVERAGE_PER_LOOKBACK = f"""
WITH bought AS {buyers(cutoffs("2016-04-09"))}, counts AS (
    SELECT lookback_days, count(DISTINCT a.user_id) AS n_candidates,
           (SELECT count(*) FROM bought) AS n_truth, count(DISTINCT bought.user_id) AS n_covered
    FROM (SELECT unnest([1, 2, 3, 5, 7, 10, 15, 21, 30]) AS lookback_days)
    LEFT JOIN {TARGET_ACTIONS} a
        ON action_time >= DATE '2016-04-09' - lookback_days AND action_time < '2016-04-09'
    LEFT JOIN bought ON a.user_id = bought.user_id
    GROUP BY lookback_days
)
SELECT *, if(n_truth = 0, 0, n_covered / n_truth) AS max_recall,
       if(n_truth = 0, 0, 6 * n_covered / (5 * n_covered + n_truth)) AS max_f11
FROM counts
"""

LABEL_BALANCE_PER_CUTOFF = f"""
WITH users AS {candidates(_DAILY_CUTOFFS)}, bought AS {buyers(_DAILY_CUTOFFS)}, counts AS (
    SELECT cutoff,
        (SELECT count(*) FROM users WHERE cutoff = days.cutoff) AS n_candidates,
        (SELECT count(*) FROM bought WHERE cutoff = days.cutoff) AS n_buyers,
        (SELECT coalesce(sum(n_purchases), 0)::BIGINT FROM bought WHERE cutoff = days.cutoff)
            AS n_purchases,
        (SELECT count(*) FROM users WHERE cutoff = days.cutoff AND label = 1) AS n_positive,
        (SELECT count(*) FROM users WHERE cutoff = days.cutoff AND label = 0) AS n_negative
    FROM {_DAILY_CUTOFFS} days
)
SELECT *, n_negative / 16 / nullif(n_positive, 0) AS pos_weight FROM counts
"""

PURCHASE_RATE_PER_PROFILE_GROUP = f"""
WITH described AS (
    SELECT label,
        coalesce((list_position({list(AGE_BANDS)}, age) - 1)::VARCHAR, 'unknown') AS age_code,
        if(sex BETWEEN 0 AND 2, sex::VARCHAR, 'unknown') AS sex_code,
        if(user_lv_cd BETWEEN 1 AND 5, user_lv_cd::VARCHAR, 'unknown') AS level_code
    FROM {candidates(cutoffs("2016-04-11"))} LEFT JOIN user_profiles USING (user_id)
)
SELECT coalesce(age_code, 'all') AS age_group, coalesce(sex_code, 'all') AS sex_group,
       coalesce(level_code, 'all') AS level_group, count(*) AS n_users,
       count(*) FILTER (label = 1) AS n_buyers, n_buyers / n_users AS buy_rate
FROM described GROUP BY CUBE (age_code, sex_code, level_code) HAVING n_users > 0
"""

PURCHASE_RATE_PER_RECENCY = f"""
WITH cases AS (
    SELECT cutoff, user_id, (cutoff - max(action_time)::DATE)::INT AS idle_days,
           count(*) FILTER (action_type = 4 AND action_time >= '2016-02-01') > 0 AS bought_before
    FROM {_DAILY_CUTOFFS} JOIN {TARGET_ACTIONS} ON action_time < cutoff
    GROUP BY cutoff, user_id HAVING max(action_time) >= cutoff - 30
)
SELECT idle_days, bought_before, count(*) AS n_cases, count(n_purchases) AS n_positive,
       n_positive / n_cases AS buy_rate
FROM cases LEFT JOIN {buyers(_DAILY_CUTOFFS)} USING (cutoff, user_id) GROUP BY idle_days, bought_before
"""

CONVERSION_PER_PRODUCT = f"""
SELECT cate, sku_id, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (action_type = 4) AS n_buyers,
       {TYPE_COUNTS}, {conversion_ratios_sql("action")}
FROM user_actions
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND cate IS NOT NULL
  AND action_time >= '2016-02-01' AND action_time < '2016-04-11'
GROUP BY cate, sku_id
"""

TIME_TO_PURCHASE_PER_CATEGORY = f"""
WITH cases AS (
    SELECT cate, {hours("min(action_time)", "min(action_time) FILTER (action_type = 4)")} AS wait
    FROM user_actions
    WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND cate IS NOT NULL
      AND action_time >= '2016-02-01' AND action_time < '2016-04-16'
    GROUP BY cate, user_id, sku_id HAVING wait IS NOT NULL
)
SELECT cate, count(*) AS n_cases, avg(wait) AS mean_hours,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_hours,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_hours,
       avg((wait < 120)::INT) AS share_5d
FROM cases GROUP BY cate
"""

EXACT_CANDIDATE_COUNTS = f"""
SELECT cate, cutoff, lookback_days, count(*) AS n_actions, count(DISTINCT user_id) AS n_users
FROM (SELECT cutoff, unnest([5, 30]) AS lookback_days FROM {_DAILY_CUTOFFS})
JOIN user_actions ON action_time >= cutoff - lookback_days AND action_time < cutoff
WHERE user_id IS NOT NULL AND cate IS NOT NULL GROUP BY ALL
"""

EXACT_ROWS_PER_ID = """
SELECT key_name, key_value, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY key_name))::BIGINT AS total_rows
FROM (UNPIVOT user_actions ON user_id, sku_id INTO NAME key_name VALUE key_value)
GROUP BY key_name, key_value
"""
