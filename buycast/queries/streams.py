"""Queries that run the streaming jobs by replaying the stored action log in arrival order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from buycast.operators.candidates import compute_baseline_scores
from buycast.operators.ranking import select_top_k
from buycast.operators.slices import DATE_COLUMN
from buycast.plans.scoring import train_and_save
from buycast.queries import shop
from buycast.settings import BACKTEST_LIST_SIZE, BACKTEST_TREE_SETTINGS, Task
from buycast.sources.table import VersionStore
from buycast.streaming.features import DailyUserCounts, TrailingHourFeatures, UserState
from buycast.streaming.ingest import CategoryExtract
from buycast.streaming.job import StreamJob
from buycast.streaming.outcomes import DailyLabels, SubmissionTracker
from buycast.streaming.scoring import StreamingScorer
from buycast.streaming.sources import replay

HISTORY_PERIOD = Task().history(shop.FORECAST_CUTOFF)

# The log is replayed in three batches, and each job stops and resumes between them.
DELIVERY_BOUNDS = (date(2016, 3, 15), shop.FORECAST_TRAIN_CUTOFF)


def _replay_actions(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, shop.actions(job.spark, data_dir), DELIVERY_BOUNDS)


def stream_category_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the target category's extract from the stream."""
    job_dir = shop.resumable_job_dir(spark, data_dir, "extract-stream")
    job = CategoryExtract(spark, job_dir)
    return _replay_actions(job, data_dir).drop(DATE_COLUMN)


def stream_daily_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's daily actions by type, excluding rows that are too late or future-dated."""
    job_dir = shop.resumable_job_dir(spark, data_dir, "daily-counts")
    return _replay_actions(DailyUserCounts(spark, job_dir), data_dir)


def stream_trailing_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 16-hour features, refreshed every four hours."""
    job_dir = shop.resumable_job_dir(spark, data_dir, "hour-features")
    job = TrailingHourFeatures(spark, job_dir, HISTORY_PERIOD)
    return _replay_actions(job, data_dir)


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's cumulative counts, active days and last-seen timestamps."""
    job_dir = shop.resumable_job_dir(spark, data_dir, "user-state")
    return _replay_actions(UserState(spark, job_dir, HISTORY_PERIOD), data_dir)


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day's active users by joining them to the purchase stream."""
    first_cutoff = HISTORY_PERIOD.first_day + timedelta(days=1)
    job_dir = shop.resumable_job_dir(spark, data_dir, "labels")
    job = DailyLabels(spark, job_dir, first_cutoff, shop.FORECAST_CUTOFF)
    return _replay_actions(job, data_dir)


def stream_submission_f11(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hits and F11 for the baseline's backtest list each hour as purchases arrive."""
    candidates = compute_baseline_scores(
        shop.actions(spark, data_dir), [shop.BACKTEST_CUTOFF]
    ).filter("is_candidate")
    baseline_top_k = select_top_k(candidates, "score", BACKTEST_LIST_SIZE)
    job_dir = shop.resumable_job_dir(spark, data_dir, "submission-tracker")
    job = SubmissionTracker(baseline_top_k, job_dir, shop.BACKTEST_CUTOFF)
    return _replay_actions(job, data_dir)


def stream_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the backtest candidates with a saved model as their actions arrive."""
    actions, profiles = shop.read_actions_and_profiles(spark, data_dir)
    job_dir = shop.resumable_job_dir(spark, data_dir, "live-scores", "user_profiles")
    model_path = f"{job_dir}/model"
    if VersionStore(spark, model_path).latest() is None:
        train_and_save(
            actions,
            profiles,
            [shop.BACKTEST_TRAIN_CUTOFF],
            model_path,
            BACKTEST_TREE_SETTINGS,
        )
    job = StreamingScorer(profiles, job_dir, model_path, shop.BACKTEST_CUTOFF)
    return _replay_actions(job, data_dir)
