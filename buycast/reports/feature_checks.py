"""Data quality and statistical checks across all features in a feature set.

Features are unpivoted to one row per value and aggregated before any shuffle, so frequent values
such as null or zero cause no skew. Wherever values are sorted, null ranks below every number,
infinity ranks above, and numbers are compared to nine decimal places.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from buycast.features.feature_set import FeatureSet
from buycast.functions.columns import array_sql, to_aliased_columns
from buycast.functions.time import cutoff_predicate
from buycast.operators.frames import fill_missing_keys, create_small_dataframe
from buycast.operators.metrics import roc_auc
from buycast.operators.ranking import with_running_totals
from buycast.operators.skew import repartition_by_row_count, lookup_join
from buycast.sources.scratch import materialize

# A value is common if it occurs in at least 1/N of the rows, so a feature has at most N such values.
MAX_COMMON_VALUES = 2000

_SORT_KEY = "coalesce(rint(value * 1e9), double('-Infinity'))"
_IS_FINITE = "abs(value) < double('Infinity')"


def _explode_features(features: FeatureSet, *columns: str) -> DataFrame:
    return features.rows.selectExpr(
        *columns, "posexplode(features) AS (position, value)"
    )


def _with_feature_names(report_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Replace the ``position`` column with the corresponding ``feature`` name."""
    other_columns = [column for column in report_df.columns if column != "position"]
    return report_df.select(
        *to_aliased_columns(feature=features.name_at("position")), *other_columns
    )


def _include_all_features(report_df: DataFrame, features: FeatureSet) -> DataFrame:
    return _with_feature_names(
        fill_missing_keys(report_df, "position", range(len(features.names))), features
    )


def summary(features: FeatureSet) -> DataFrame:
    """Return each feature's null, infinity and zero counts, and statistics of its finite values."""
    count_exprs = {
        "n_rows": "count(*)",
        "n_null": "count_if(value IS NULL)",
        "n_infinite": f"count_if(NOT {_IS_FINITE})",
        "n_zero": "count_if(value = 0)",
    }
    agg_functions = {
        "min_value": "min",
        "max_value": "max",
        "mean_value": "avg",
        "std_value": "stddev",
    }
    stat_exprs = {
        name: f"{f}(value) FILTER (WHERE {_IS_FINITE})"
        for name, f in agg_functions.items()
    }
    report_df = (
        _explode_features(features)
        .groupBy("position")
        .agg(*to_aliased_columns(**count_exprs, **stat_exprs))
    )
    return _include_all_features(report_df, features).fillna(0, list(count_exprs))


def compute_quantiles(
    features: FeatureSet, percentiles: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles of each feature's finite values, with relative rank error ``1 / accuracy``."""
    fractions = array_sql(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_expr = f"percentile_approx(value, {fractions}, {accuracy})"
    quantiles_df = (
        _explode_features(features)
        .filter(_IS_FINITE)
        .groupBy("position")
        .agg(*to_aliased_columns(n_values="count(*)", found=quantiles_expr))
        .selectExpr("*", f"posexplode({array_sql(percentiles)}) AS (nth, pct)")
        .selectExpr("position", "pct", "n_values", "found[nth] AS estimate")
    )
    return _with_feature_names(quantiles_df, features)


def compute_feature_auc(training_set: FeatureSet) -> DataFrame:
    """Compute each feature's univariate ROC AUC. Below 0.5, lower values predict a purchase."""
    report_df = roc_auc(
        _explode_features(training_set, "label"), _SORT_KEY, by=["position"]
    )
    return _include_all_features(report_df, training_set).fillna(
        0, ["n_positive", "n_negative"]
    )


def drift(features: FeatureSet, train_cutoff: date, score_cutoff: date) -> DataFrame:
    """Compare each feature at two cutoffs by null rate and Kolmogorov-Smirnov distance."""
    predicates = {
        "train": cutoff_predicate(train_cutoff),
        "score": cutoff_predicate(score_cutoff),
    }
    histogram_df = (
        _explode_features(features, "cutoff")
        .groupBy("position", *to_aliased_columns(sort_key=_SORT_KEY))
        .agg(
            *to_aliased_columns(
                **{
                    split: f"count_if({predicate})"
                    for split, predicate in predicates.items()
                }
            )
        )
    )
    cumulative_df = with_running_totals(
        histogram_df,
        ["sort_key"],
        ["position"],
        sums={f"{split}_so_far": split for split in predicates},
    )
    totals_df = cumulative_df.groupBy("position").agg(
        *to_aliased_columns(n_train="sum(train)", n_score="sum(score)")
    )
    is_null = "sort_key = double('-Infinity')"
    cdf_diff_expr = (
        "try_divide(train_so_far, n_train) - try_divide(score_so_far, n_score)"
    )
    report_df = (
        cumulative_df.join(broadcast(totals_df), "position")
        .groupBy("position")
        .agg(
            *to_aliased_columns(
                train_null_share=f"try_divide(sum(if({is_null}, train, 0)), sum(train))",
                score_null_share=f"try_divide(sum(if({is_null}, score, 0)), sum(score))",
                ks_distance=f"max(abs({cdf_diff_expr}))",
            )
        )
    )
    return _include_all_features(report_df, features)


def compute_rank_vectors(features: FeatureSet) -> DataFrame:
    """Return a ``ranks`` vector of per-feature ranks for each row, using the average rank for ties.

    Rows are repartitioned before they are exploded. The ranks of common values are broadcast, so
    regardless of cardinality, only rare values may need a shuffle.
    """
    keys = features.keys
    join_keys = ["position", "sort_key"]
    n_rows = features.rows.count()
    n_values = n_rows * len(features.names)

    def unpivot_features(df: DataFrame) -> DataFrame:
        exploded_df = _explode_features(replace(features, rows=df), *keys)
        return exploded_df.select(
            *keys, "position", *to_aliased_columns(sort_key=_SORT_KEY)
        )

    histogram_df = (
        unpivot_features(features.rows)
        .groupBy(*join_keys)
        .agg(*to_aliased_columns(tied="count(*)"))
    )
    ranks_df = with_running_totals(
        histogram_df, ["sort_key"], ["position"], sums={"so_far": "tied"}
    )
    ranks_df = ranks_df.selectExpr(
        *join_keys, "tied", "so_far - (tied - 1) / 2 AS rank"
    )
    is_common = col("tied") * MAX_COMMON_VALUES >= n_rows
    common_ranks_df, rare_ranks_df = (
        ranks_df.filter(predicate).drop("tied") for predicate in (is_common, ~is_common)
    )

    values_df = unpivot_features(
        repartition_by_row_count(features.rows, keys, n_values)
    )
    values_df = lookup_join(values_df, common_ranks_df, join_keys, spread_by="user_id")
    rare_df = values_df.filter("rank IS NULL").drop("rank")
    rare_df = lookup_join(
        rare_df, rare_ranks_df, join_keys, spread_by="user_id", how="inner"
    )
    return (
        values_df.filter("rank IS NOT NULL")
        .unionByName(repartition_by_row_count(rare_df, keys, n_values))
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                ranks="sort_array(collect_list(struct(position, rank))).rank"
            )
        )
        .withColumn("ranks", array_to_vector("ranks"))
    )


def find_correlated_pairs(features: FeatureSet, min_rho: float = 0.95) -> DataFrame:
    """Return feature pairs whose absolute Spearman correlation is at least ``min_rho``.

    MLlib aggregates the correlation matrix over the ranked rows, so only that matrix, whose size is
    fixed by the feature catalogue, is collected. MLlib's built-in Spearman method would put all
    tied values in one task.
    """
    features = features.materialized()
    pairs = []
    if features.rows.count() > 1:
        ranked_df = materialize(compute_rank_vectors(features))
        rho = Correlation.corr(ranked_df, "ranks").first()[0].toArray()
        is_correlated = np.triu(np.abs(np.nan_to_num(rho)) >= min_rho, k=1)
        names = features.names
        pairs = [
            (*sorted((names[a], names[b])), rho[a, b])
            for a, b in np.argwhere(is_correlated)
        ]
    schema = "feature_a string, feature_b string, rho double"
    return create_small_dataframe(features.rows.sparkSession, pairs, schema)
