"""Heuristic baseline that ranks candidates by their action count over the last five days."""

from pyspark.sql import DataFrame, SparkSession

from buycast.functions.time import date_range
from buycast.operators.candidates import buyers, compute_baseline_scores
from buycast.operators.metrics import list_quality
from buycast.operators.ranking import select_top_k
from buycast.queries import shop
from buycast.reports import rankings
from buycast.settings import BACKTEST_LIST_SIZE, FORECAST_LIST_SIZE, Task
from buycast.sources.scratch import materialize, output_folder
from buycast.sources.submission import (
    read_submission,
    with_placeholder_sku,
    write_submission,
)


def _build_backtest_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_baseline_scores(
        shop.actions(spark, data_dir), [shop.BACKTEST_CUTOFF]
    )


def submission_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's top users at the forecast cutoff and write the submission file."""
    users = compute_baseline_scores(
        shop.actions(spark, data_dir), [shop.FORECAST_CUTOFF]
    ).filter("is_candidate")
    top_users = materialize(select_top_k(users, "score", FORECAST_LIST_SIZE))
    write_submission(top_users, f"{output_folder(spark, 'baseline')}/submission.csv")
    return with_placeholder_sku(top_users).select("place", "user_id", "sku_id", "score")


def submission_file_f11(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline's backtest submission and evaluate the file as its recipient would."""
    users = _build_backtest_rankings(spark, data_dir).filter("is_candidate")
    path = f"{output_folder(spark, 'baseline')}/backtest.csv"
    write_submission(
        materialize(select_top_k(users, "score", BACKTEST_LIST_SIZE)), path
    )
    ground_truth = buyers(shop.actions(spark, data_dir), [shop.BACKTEST_CUTOFF])
    return list_quality(read_submission(spark, path), ground_truth)


def top_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's top users for each category at the forecast cutoff."""
    users = compute_baseline_scores(
        shop.actions(spark, data_dir), [shop.FORECAST_CUTOFF], Task(category=None)
    )
    top_users = select_top_k(
        users.filter("is_candidate"), "score", FORECAST_LIST_SIZE, by=["cate"]
    )
    return top_users.select("cate", "place", "user_id", "score")


def hits_and_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's backtest predictions with actual purchases for each user."""
    return rankings.classify_outcomes(
        _build_backtest_rankings(spark, data_dir), BACKTEST_LIST_SIZE
    )


def f11_by_list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's F11 for every list size, to choose how many users to submit."""
    metrics = rankings.compute_metrics_by_list_size(
        _build_backtest_rankings(spark, data_dir)
    )
    return metrics.drop("score", "label", "n_truth")


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift for each decile of the baseline ranking."""
    return rankings.compute_decile_lift(_build_backtest_rankings(spark, data_dir))


def rolling_baseline_f11(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline precision, recall and F11 per daily cutoff as a benchmark for models."""
    actions = shop.actions(spark, data_dir)
    cutoffs = date_range(shop.BACKTEST_TRAIN_CUTOFF, shop.FORECAST_CUTOFF)
    users = compute_baseline_scores(actions, cutoffs).filter("is_candidate")
    ground_truth = buyers(actions, cutoffs)
    return rankings.compute_metrics_by_cutoff(
        users, "score", ground_truth, cutoffs, BACKTEST_LIST_SIZE
    )
