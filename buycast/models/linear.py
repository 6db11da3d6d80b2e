"""A small logistic regression with a unique optimum: a reproducible baseline for the tree model."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from buycast.functions.columns import array_sql
from buycast.functions.time import Period, cutoff_predicate
from buycast.models.fitting import (
    ClassBalance,
    repartition_for_training,
    purchase_probability,
    require_no_label_leakage,
)
from buycast.operators.candidates import is_candidate, label, aggregate_per_cutoff
from buycast.operators.slices import filter_target_actions
from buycast.settings import Task
from buycast.sources.scratch import materialize


def build_log_count_features(
    actions: DataFrame,
    cutoffs: Sequence[date],
    window_days: Sequence[int],
    task: Task = Task(),
) -> DataFrame:
    """Build each candidate's ``label`` and ``inputs``: ln(1 + count) per window and action type."""

    def build_aggregates(cutoff: date) -> dict[str, str]:
        features_sql = array_sql(
            f"log1p(count_if(action_type = {action_type} AND {Period.days_before(cutoff, days).holds()}))"
            for days in window_days
            for action_type in task.action_types
        )
        return {
            "keep": is_candidate(cutoff, task),
            "inputs": features_sql,
            "label": label(cutoff, task),
        }

    earliest_window = Period.days_before(
        min(cutoffs), max(task.lookback_days, *window_days)
    )
    target_actions = filter_target_actions(
        actions, Period(earliest_window.start, task.labels_end(max(cutoffs))), task
    )
    return (
        aggregate_per_cutoff(target_actions, cutoffs, task, build_aggregates)
        .filter("keep")
        .drop("keep")
    )


def score_with_linear_model(
    actions: DataFrame,
    train_cutoff: date,
    score_cutoff: date,
    window_days: Sequence[int] = (5, 30),
    l2_penalty: float = 0.005,
    task: Task = Task(),
) -> DataFrame:
    """Train at ``train_cutoff`` and return ``prob`` and ``label`` for ``score_cutoff`` candidates.

    The fit minimizes the class-weighted mean log loss plus ``l2_penalty`` times the sum of the
    squared, unstandardized coefficients. The intercept is not penalized.
    """
    require_no_label_leakage(task.labels_end(train_cutoff), score_cutoff)
    features_df = materialize(
        build_log_count_features(
            actions, [train_cutoff, score_cutoff], window_days, task
        )
    )
    features_df = features_df.withColumn("features", array_to_vector("inputs")).drop(
        "inputs"
    )
    train_df = features_df.filter(cutoff_predicate(train_cutoff))
    balance = ClassBalance.of(train_df)
    examples = train_df.withColumn("weight", balance.weight())
    # MLlib's L2 penalty is regParam / 2 times the sum of squared coefficients.
    model = LogisticRegression(
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-12,
        maxIter=300,
    ).fit(repartition_for_training(examples, task.keys, balance.n_rows))
    scored = model.transform(features_df.filter(cutoff_predicate(score_cutoff)))
    return scored.select(*task.keys, purchase_probability(), "label")
