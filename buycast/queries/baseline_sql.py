"""Reference SQL for the baseline queries."""

from buycast.queries.shop_sql import F11, buyers, candidates, cutoffs, daily_cutoffs_sql

_BACKTEST_CUTOFF = cutoffs("2016-04-09")
_DAILY_CUTOFFS = daily_cutoffs_sql("2016-04-04", "2016-04-16")

MOST_ACTIVE_USERS = f"""
SELECT place, user_id, -1::BIGINT AS sku_id, score
FROM {candidates(cutoffs("2016-04-16"))} WHERE place <= 1000
"""

MOST_ACTIVE_USERS_PER_CATEGORY = """
SELECT cate, row_number() OVER (PARTITION BY cate ORDER BY score DESC, user_id) AS place,
       user_id, score
FROM (
    SELECT cate, user_id, count(*) FILTER (action_time >= '2016-04-11') AS score FROM user_actions
    WHERE user_id IS NOT NULL AND cate IS NOT NULL
      AND action_time >= '2016-03-17' AND action_time < '2016-04-16'
    GROUP BY ALL
) QUALIFY place <= 1000
"""

OUTCOME_PER_USER = f"""
SELECT user_id, CASE
    WHEN place <= 710 AND label = 1 THEN 'hit'
    WHEN place <= 710 THEN 'false_alarm'
    WHEN place IS NOT NULL THEN 'missed_candidate'
    ELSE 'missed_outsider' END AS outcome, place
FROM {candidates(_BACKTEST_CUTOFF)} FULL JOIN {buyers(_BACKTEST_CUTOFF)} USING (user_id)
WHERE place <= 710 OR n_purchases > 0
"""

METRICS_PER_LIST_SIZE = f"""
WITH lists AS (
    SELECT place AS n_predicted, user_id, (sum(label) OVER (ORDER BY place))::BIGINT AS hits,
           (SELECT count(*) FROM {buyers(_BACKTEST_CUTOFF)}) AS n_truth
    FROM {candidates(_BACKTEST_CUTOFF)}
)
SELECT n_predicted AS list_size, user_id, hits, hits / n_predicted AS precision_rate,
       if(n_truth = 0, 0, hits / n_truth) AS recall_rate, {F11} AS f11,
       row_number() OVER (ORDER BY {F11} DESC, n_predicted) = 1 AS is_best
FROM lists
"""

LIFT_PER_DECILE = f"""
WITH ranked AS {candidates(_BACKTEST_CUTOFF)},
totals AS (SELECT count(*) AS n, nullif(sum(label), 0) AS all_buyers FROM ranked)
SELECT ((place - 1) * 10 // n + 1)::INT AS decile, count(*) AS n_users,
       sum(label)::BIGINT AS n_buyers, n_buyers / n_users AS buy_rate,
       buy_rate / (all_buyers / n) AS lift,
       sum(n_buyers) OVER (ORDER BY decile) / all_buyers AS captured
FROM ranked, totals GROUP BY decile, n, all_buyers
"""

METRICS_PER_CUTOFF = f"""
WITH listed AS (
    SELECT cutoff, count(*) AS users, count(*) FILTER (label = 1) AS buying
    FROM {candidates(_DAILY_CUTOFFS)} WHERE place <= 710 GROUP BY ALL
), bought AS (SELECT cutoff, count(*) AS all_buyers FROM {buyers(_DAILY_CUTOFFS)} GROUP BY ALL)
SELECT cutoff, coalesce(users, 0) AS n_predicted, coalesce(all_buyers, 0) AS n_truth,
       coalesce(buying, 0) AS hits, if(hits = 0, 0, hits / n_predicted) AS precision_rate,
       if(hits = 0, 0, hits / n_truth) AS recall_rate, {F11} AS f11
FROM {_DAILY_CUTOFFS} LEFT JOIN listed USING (cutoff) LEFT JOIN bought USING (cutoff)
"""

BACKTEST_METRICS = f"""
SELECT * EXCLUDE (cutoff) FROM ({METRICS_PER_CUTOFF}) WHERE cutoff = '2016-04-09'
"""
