"""Helpers for building small test inputs and inspecting results."""

from datetime import datetime
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from buycast.operators.frames import create_small_dataframe
from buycast.sources import schemas


def action(user_id, time, kind=1, sku=10, cate=8, received=None) -> tuple:
    """Build an action log row. ``received`` defaults to the event time."""
    action_time, received = (
        t and datetime.fromisoformat(t) for t in (time, received or time)
    )
    return (user_id, sku, action_time, kind, cate, received)


def action_log(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_dataframe(spark, rows, schemas.ACTIONS)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC directly by comparing all positive-negative pairs."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()
