"""SQL fragments shared by the reference queries."""

ACTION_TYPES = range(1, 7)
TYPE_COUNTS = ", ".join(
    f"count(*) FILTER (action_type = {t}) AS action_{t}" for t in ACTION_TYPES
)
ACTIVE_DAYS = "count(DISTINCT action_time::DATE)"
ACTIVE_HOURS = "count(DISTINCT hour(action_time))"
BUY_DAYS = "nullif(count(DISTINCT action_time::DATE) FILTER (action_type = 4), 0)"
LAST_BUY = "max(action_time) FILTER (action_type = 4)"
F11 = "if(hits = 0, 0, 6 * hits / (5 * n_predicted + n_truth))"

TARGET_ACTIONS = """(
    SELECT * FROM user_actions
    WHERE cate = 8 AND user_id IS NOT NULL AND action_time IS NOT NULL)"""


def cutoffs(*dates: str) -> str:
    return f"(SELECT unnest({list(dates)})::DATE AS cutoff)"


def daily_cutoffs_sql(first: str, last: str) -> str:
    date_series = f"generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({date_series})::DATE AS cutoff)"


def hours(start: str, end: str) -> str:
    return f"date_sub('hour', ({start})::TIMESTAMP, ({end})::TIMESTAMP)"


def conversion_ratios_sql(prefix: str) -> str:
    return ", ".join(
        f"""CASE WHEN {prefix}_{t} > 0 THEN {prefix}_4 / {prefix}_{t}
                 WHEN {prefix}_4 > 0 THEN 'inf'::DOUBLE END AS {prefix}_{t}_ratio"""
        for t in (1, 2, 5, 6)
    )


def buyers(cutoffs_sql: str) -> str:
    """Build SQL for ``cutoff, user_id, n_purchases`` at each cutoff in ``cutoffs_sql``."""
    return f"""(
    SELECT cutoff, user_id, count(*) AS n_purchases
    FROM {cutoffs_sql} JOIN {TARGET_ACTIONS} ON action_time >= cutoff AND action_time < cutoff + 5
    WHERE action_type = 4 GROUP BY ALL)"""


def candidates(cutoffs_sql: str) -> str:
    """Build SQL for ``cutoff, user_id, score, label, place`` at each cutoff in ``cutoffs_sql``."""
    return f"""(
    SELECT cutoff, user_id, score, (n_purchases IS NOT NULL)::INT AS label,
           row_number() OVER (PARTITION BY cutoff ORDER BY score DESC, user_id) AS place
    FROM (
        SELECT cutoff, user_id, count(*) FILTER (action_time >= cutoff - 5) AS score
        FROM {cutoffs_sql} JOIN {TARGET_ACTIONS} ON action_time >= cutoff - 30 AND action_time < cutoff
        GROUP BY ALL
    ) LEFT JOIN {buyers(cutoffs_sql)} USING (cutoff, user_id))"""
