"""Queries for forecasting, backtesting and model analysis."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buycast.features.assembly import training_set
from buycast.functions.time import date_literal, date_range
from buycast.models.boosted_trees import train
from buycast.models.inspection import compute_feature_importances, compute_loss_curve
from buycast.models.linear import score_with_linear_model
from buycast.operators.candidates import buyers, compute_baseline_scores
from buycast.operators.ranking import select_top_k
from buycast.operators.slices import deliveries
from buycast.plans.backtest import (
    Backtest,
    Holdout,
    calibrated_scores,
    rolling_backtest,
)
from buycast.plans.experiments import ablate_families, search_settings
from buycast.plans.forecast import Forecast
from buycast.plans.recurring import RecurringForecast
from buycast.plans.scoring import score_with_saved_model, train_and_save
from buycast.queries import shop
from buycast.reports.comparison import f11_gain
from buycast.reports.rankings import build_model_rankings, compute_metrics_by_list_size
from buycast.settings import BACKTEST_TREE_SETTINGS, FORECAST_TREE_SETTINGS, Task
from buycast.sources.scratch import materialize, output_folder, reusable_folder

FORECAST = Forecast(shop.FORECAST_TRAIN_CUTOFF, shop.FORECAST_CUTOFF)
BACKTEST = Backtest(shop.BACKTEST_TRAIN_CUTOFF, shop.BACKTEST_CUTOFF)
RECURRING_CUTOFFS = date_range(date(2016, 4, 6), shop.FORECAST_CUTOFF, step=5)
LAST_THREE_CUTOFFS = (*shop.STACKED_CUTOFFS[-2:], shop.BACKTEST_CUTOFF)


def _build_backtest_holdout(
    spark: SparkSession, data_dir: str, task: Task = Task()
) -> Holdout:
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    train_cutoffs = [shop.BACKTEST_TRAIN_CUTOFF]
    return Holdout.build(actions, profiles, train_cutoffs, shop.BACKTEST_CUTOFF, task)


def forecast_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a submission file from the raw action and profile files and return all candidates."""
    return FORECAST.from_files(
        spark, *shop.raw_file_paths(data_dir), shop.warehouse_dir(spark)
    )


def forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users most likely to buy after the forecast cutoff and write a submission file."""
    submission_path = f"{output_folder(spark, 'forecast')}/submission.csv"
    return FORECAST.from_tables(
        *shop.read_actions_and_profiles(spark, data_dir), submission_path
    )


def recurring_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three forecasts and their outcomes, each using only data received by its cutoff."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    job_dir = shop.resumable_job_dir(
        spark, data_dir, "recurring-forecast", "user_profiles"
    )
    job = RecurringForecast(spark, job_dir)
    *cutoff_batches, final_batch = deliveries(actions, RECURRING_CUTOFFS)
    for cutoff, batch in zip(RECURRING_CUTOFFS, cutoff_batches, strict=True):
        job.receive(batch, f"until-{cutoff}")
        job.run(profiles, cutoff)
    job.receive(final_batch, "rest")
    return job.read()


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive and top three negative contributions per submitted user.

    One row per user, ``direction`` and ``strength`` (1 is the strongest), with the ``feature``, its
    value, and its ``contribution`` to the user's log odds relative to ``base_log_odds``.
    """
    return FORECAST.explain(*shop.read_actions_and_profiles(spark, data_dir))


def backtest_f11(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast a week earlier and evaluate its predictions against actual purchases."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    fingerprint = shop.fingerprint_tables(spark, data_dir, "user_actions")
    return BACKTEST.from_tables(
        actions, profiles, reusable_folder(spark, "backtest"), fingerprint
    )


def backtest_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest from the raw files, reusing any intermediate results a forecast saved."""
    return BACKTEST.from_files(
        spark, *shop.raw_file_paths(data_dir), shop.warehouse_dir(spark)
    )


def model_f11_by_list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's backtest F11 at every list size to choose how many users to submit."""
    _, scores = _build_backtest_holdout(spark, data_dir).fit()
    actual_buyers = buyers(shop.actions(spark, data_dir), [shop.BACKTEST_CUTOFF])
    return compute_metrics_by_list_size(
        materialize(build_model_rankings(scores, actual_buyers))
    ).selectExpr(
        "list_size",
        "user_id",
        "score AS prob",
        "label = 1 AS is_buyer",
        "* EXCEPT (list_size, user_id, score, label)",
    )


def f11_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's backtest F11 gain over the baseline, with a 95% confidence interval."""
    _, scores = _build_backtest_holdout(spark, data_dir).fit()
    baseline_scores = materialize(
        compute_baseline_scores(shop.actions(spark, data_dir), [shop.BACKTEST_CUTOFF])
    )
    candidates = baseline_scores.filter("is_candidate")
    model_top_k = select_top_k(scores, "prob", BACKTEST.list_size)
    baseline_top_k = select_top_k(candidates, "score", BACKTEST.list_size)
    gain = f11_gain(
        candidates, baseline_scores.filter("label = 1"), model_top_k, baseline_top_k
    )
    return gain.selectExpr(f"{date_literal(shop.BACKTEST_CUTOFF)} AS cutoff", "*")


def rolling_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest at three cutoffs to check that model performance is stable over time."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    output_dir = output_folder(spark, "rolling-backtest")
    return rolling_backtest(actions, profiles, LAST_THREE_CUTOFFS, output_dir)


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase probability and actual label for each backtest candidate."""
    _, scores = _build_backtest_holdout(spark, data_dir).fit()
    return scores.drop("cutoff")


def every_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all categories, including sparse ones, with a single pooled model."""
    _, scores = _build_backtest_holdout(spark, data_dir, Task(category=None)).fit()
    return scores.drop("cutoff")


def sliding_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score backtest candidates with one model fit on the combined training sets of four cutoffs."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    holdout = Holdout.build(
        actions, profiles, shop.STACKED_CUTOFFS, shop.BACKTEST_CUTOFF
    )
    model, scores = holdout.fit()
    return scores.selectExpr(
        "user_id", "prob", "label", f"{model.balance.n_rows}L AS n_train"
    )


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model once, then reload it to score three later cutoffs."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    output_dir = output_folder(spark, "scoring")
    model_path = f"{output_dir}/model"
    scores_path = f"{output_dir}/scores"
    train_cutoff, *scoring_cutoffs = shop.ALL_CUTOFFS
    train_and_save(
        actions, profiles, [train_cutoff], model_path, BACKTEST_TREE_SETTINGS
    )
    return score_with_saved_model(
        actions, profiles, scoring_cutoffs, model_path, scores_path
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the backtest scores so the probabilities sum to the expected number of buyers."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    return calibrated_scores(
        actions, profiles, *LAST_THREE_CUTOFFS, FORECAST_TREE_SETTINGS
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the backtest with a linear model of recent counts, as a baseline for the tree model."""
    actions = shop.actions(spark, data_dir)
    return score_with_linear_model(
        actions, shop.BACKTEST_TRAIN_CUTOFF, shop.BACKTEST_CUTOFF
    )


def model_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search tree depth and minimum child weight by backtest F11 and save the best model."""
    param_grid = [
        replace(BACKTEST_TREE_SETTINGS, max_depth=depth, min_child_weight=weight)
        for depth in (3, 5)
        for weight in (4, 6)
    ]
    actual_buyers = buyers(shop.actions(spark, data_dir), [shop.BACKTEST_CUTOFF])
    holdout = _build_backtest_holdout(spark, data_dir)
    return search_settings(
        holdout, actual_buyers, param_grid, output_folder(spark, "best-model")
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and out-of-time loss at each of 20 boosting rounds to guide early stopping."""
    holdout = _build_backtest_holdout(spark, data_dir)
    model = train(holdout.training, replace(FORECAST_TREE_SETTINGS, n_trees=20))
    return compute_loss_curve(model, holdout.training, holdout.later)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the forecast model."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    training_data = training_set(
        actions, profiles, [FORECAST.train_cutoff]
    ).materialized()
    return compute_feature_importances(spark, train(training_data, FORECAST.trees))


def feature_block_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature family's contribution by backtesting the model without it."""
    return ablate_families(_build_backtest_holdout(spark, data_dir))
