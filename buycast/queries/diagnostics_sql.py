"""Reference SQL for the feature diagnostics. Assumes a non-empty candidate set."""

from buycast.queries.datasets_sql import named_features_sql
from buycast.queries.shop_sql import cutoffs


def _unpivot_features_sql(*cutoff_dates: str) -> str:
    """Unpivot to one row per cutoff, user and feature, with ``value`` and ``sort_key`` columns."""
    return f"""(
    SELECT *, coalesce(round(value, 9), '-inf'::DOUBLE) AS sort_key
    FROM (
        SELECT cutoff, user_id, label, COLUMNS(* EXCLUDE (cutoff, cate, user_id, label))::DOUBLE
        FROM {named_features_sql(cutoffs(*cutoff_dates))}
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cutoff, user_id, label)))))"""


_TRAINING_VALUES = _unpivot_features_sql("2016-04-11")

FINITE_VALUES_PER_FEATURE = f"""
SELECT feature, list(value ORDER BY value) AS sorted_values
FROM {_TRAINING_VALUES} WHERE isfinite(value) GROUP BY feature
"""

SUMMARY_PER_FEATURE = f"""
SELECT feature, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (isinf(value)) AS n_infinite, count(*) FILTER (value = 0) AS n_zero,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_samp(finite) AS std_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM {_TRAINING_VALUES})
GROUP BY feature
"""

_MEAN_RANKS = f"""(
    SELECT feature, user_id, label, rank() OVER (PARTITION BY feature ORDER BY sort_key)
           + (count(*) OVER (PARTITION BY feature, sort_key) - 1) / 2 AS mean_rank
    FROM {_TRAINING_VALUES})"""

AUC_PER_FEATURE = f"""
SELECT feature, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative,
       (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM {_MEAN_RANKS} GROUP BY feature
"""

STRONGLY_CORRELATED_PAIRS = f"""
WITH ranks AS MATERIALIZED {_MEAN_RANKS}
SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.mean_rank, b.mean_rank) AS rho
FROM ranks a JOIN ranks b ON a.user_id = b.user_id AND a.feature < b.feature
GROUP BY ALL HAVING isfinite(rho) AND abs(rho) >= 0.95
"""

DRIFT_PER_FEATURE = f"""
WITH shares AS (
    SELECT feature, value, cutoff = '2016-04-11' AS is_train,
        count(*) FILTER (is_train) OVER so_far
            / nullif(count(*) FILTER (is_train) OVER whole, 0) AS train_share,
        count(*) FILTER (NOT is_train) OVER so_far
            / nullif(count(*) FILTER (NOT is_train) OVER whole, 0) AS score_share
    FROM {_unpivot_features_sql("2016-04-11", "2016-04-16")}
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY sort_key)
)
SELECT feature, avg((value IS NULL)::INT) FILTER (is_train) AS train_null_share,
       avg((value IS NULL)::INT) FILTER (NOT is_train) AS score_null_share,
       max(abs(train_share - score_share)) AS ks_distance
FROM shares GROUP BY feature
"""
