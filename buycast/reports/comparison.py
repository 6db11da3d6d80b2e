"""Statistical significance of the F11 difference between two lists of predicted buyers."""

import numpy as np
from pyspark.sql import DataFrame

from buycast.functions.columns import to_aliased_columns
from buycast.operators.frames import create_small_dataframe, union_by_name

N_RESAMPLES = 100_000

# Bit flags that are combined into one membership bitmask per user.
BUYER, ON_MODEL_LIST, ON_BASELINE_LIST = 1, 2, 4
_FLAG_COMBINATIONS = np.arange(8)


def f11_gain(
    candidates: DataFrame,
    actual_buyers: DataFrame,
    model_top_k: DataFrame,
    baseline_top_k: DataFrame,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with model F11 minus baseline F11 and a paired bootstrap interval over users.

    The gain depends only on the user count for each of the eight flag combinations. Spark computes
    those counts, so resampling users with replacement reduces to drawing eight multinomial counts.
    """
    users_by_flag = {
        0: candidates,
        BUYER: actual_buyers,
        ON_MODEL_LIST: model_top_k,
        ON_BASELINE_LIST: baseline_top_k,
    }
    flagged_users = union_by_name(
        users.selectExpr("user_id", f"{flag} AS mark")
        for flag, users in users_by_flag.items()
    )
    user_masks = flagged_users.groupBy("user_id").agg(
        *to_aliased_columns(kind="bit_or(mark)")
    )
    counts_by_mask = dict(user_masks.groupBy("kind").count().collect())
    counts = np.array([counts_by_mask.get(mask, 0) for mask in _FLAG_COMBINATIONS])

    n_users = int(counts.sum())
    resampled_counts = np.random.default_rng(seed).multinomial(
        n_users, counts / (n_users or 1), N_RESAMPLES
    )
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]
    low, high = np.quantile(
        _compute_f11_gain(resampled_counts), quantile_levels, method="inverted_cdf"
    )
    metric_masks = {
        "n_users": 0,
        "n_truth": BUYER,
        "n_predicted": ON_MODEL_LIST,
        "model_hits": BUYER + ON_MODEL_LIST,
        "baseline_hits": BUYER + ON_BASELINE_LIST,
        "n_shared": ON_MODEL_LIST + ON_BASELINE_LIST,
        "shared_hits": BUYER + ON_MODEL_LIST + ON_BASELINE_LIST,
    }
    row = [
        *(_count_with_flags(counts, mask) for mask in metric_masks.values()),
        _compute_f11_gain(counts),
        low,
        high,
    ]
    schema = "".join(f"{name} bigint, " for name in metric_masks)
    schema += "f11_gain double, gain_low double, gain_high double"
    return create_small_dataframe(actual_buyers.sparkSession, [row], schema)


def _count_with_flags(counts: np.ndarray, mask: int) -> np.ndarray:
    return counts[..., _FLAG_COMBINATIONS & mask == mask].sum(axis=-1)


def _compute_f11_gain(counts: np.ndarray) -> np.ndarray:
    def compute_f11(list_flag: int) -> np.ndarray:
        denominator = 5 * _count_with_flags(counts, list_flag) + _count_with_flags(
            counts, BUYER
        )
        return (
            6
            * _count_with_flags(counts, BUYER + list_flag)
            / np.maximum(denominator, 1)
        )

    return compute_f11(ON_MODEL_LIST) - compute_f11(ON_BASELINE_LIST)
