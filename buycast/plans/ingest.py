"""Ingest raw files into typed tables. Bad lines are quarantined, and reruns are idempotent."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from buycast.functions.time import Period
from buycast.operators.profiles import merge_profiles, require_unique_users
from buycast.operators.slices import (
    DATE_COLUMN,
    filter_by_category,
    daily_activity,
    filter_by_period,
    build_feature_log,
    with_action_date,
)
from buycast.session import run_concurrently
from buycast.settings import Task
from buycast.sources.action_files import split_action_lines
from buycast.sources.files import fingerprint
from buycast.sources.lines import read_lines
from buycast.sources.profile_files import split_profile_lines
from buycast.sources.schemas import ACTION_COLUMNS, PROFILE_COLUMNS
from buycast.sources.scratch import materialize
from buycast.sources.table import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The rows read back after a load, with counts of bad lines and deduplicated users."""

    rows: DataFrame
    n_bad_lines: int
    n_repeated_users: int = 0


@dataclass(frozen=True)
class FeatureInputs:
    """Saved input tables for one task's features. ``state`` is their source files' fingerprint."""

    actions: DataFrame
    profiles: DataFrame
    state: str


class Warehouse:
    """The typed tables under one root directory, and the jobs that populate them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self.action_log = VersionedTable(
            spark, f"{root}/action_log", partition_by=DATE_COLUMN
        )
        self.action_quarantine = VersionedTable(spark, f"{root}/action_quarantine")
        self.activity = VersionedTable(spark, f"{root}/daily_activity")
        self.profiles = VersionedTable(spark, f"{root}/profiles")
        self.profile_quarantine = VersionedTable(spark, f"{root}/profile_quarantine")

    def extract(self, category: int) -> VersionedTable:
        """Return the date-partitioned table of one category's actions."""
        return VersionedTable(
            self._spark, f"{self._root}/extract_{category}", partition_by=DATE_COLUMN
        )

    def load_actions(self, lines: DataFrame, **metadata: Any) -> LoadResult:
        """Overwrite the action log with the valid lines of all action files."""
        actions, bad_lines = split_action_lines(lines)
        n_bad_lines = _quarantine_bad_lines(self.action_quarantine, bad_lines, "action")
        self.action_log.replace(with_action_date(actions), **metadata)
        return LoadResult(self.action_log.read(), n_bad_lines)

    def load_extract(
        self, lines: DataFrame, category: int, **metadata: Any
    ) -> LoadResult:
        """Overwrite a category's extract directly from the action files."""
        actions, bad_lines = split_action_lines(lines, wanted=f"cate = {category}")
        n_bad_lines = _quarantine_bad_lines(self.action_quarantine, bad_lines, "action")
        extract_table = self.extract(category)
        extract_table.replace(_build_category_extract(actions, category), **metadata)
        return LoadResult(extract_table.read(), n_bad_lines)

    def saved_extract(
        self, actions: DataFrame, category: int, inputs: str
    ) -> DataFrame:
        """Return a category's extract, built from ``actions`` unless already saved for ``inputs``."""
        extract_table = self.extract(category)
        return extract_table.ensure(
            lambda: _build_category_extract(actions, category), inputs=inputs
        )

    def category_window(
        self, actions: DataFrame, category: int, period: Period, inputs: str
    ) -> DataFrame:
        """Return the saved extract's rows in ``period``, reading only matching date partitions."""
        return filter_by_period(
            self.saved_extract(actions, category, inputs), period
        ).drop(DATE_COLUMN)

    def feature_inputs(
        self, action_files: str, profile_files: str, task: Task
    ) -> FeatureInputs:
        """Save the log, extract, daily activity and profiles, unless already built from these files.

        Features are then built from the extract and the daily activity, without reading the log.
        """
        task.require_one_category()
        fingerprints = [
            fingerprint(self._spark, path) for path in (action_files, profile_files)
        ]
        actions, profiles = run_concurrently(
            self._spark,
            lambda: self._saved_feature_log(action_files, fingerprints[0], task),
            lambda: self._saved_profiles(profile_files, fingerprints[1]),
        )
        return FeatureInputs(actions, profiles, "/".join(fingerprints))

    def load_profiles(self, lines: DataFrame, **metadata: Any) -> LoadResult:
        """Overwrite the profile table with each user's last valid line in the profile files."""
        profiles, bad_lines = split_profile_lines(lines)
        n_bad_lines = _quarantine_bad_lines(
            self.profile_quarantine, bad_lines, "profile"
        )
        n_duplicate_users = profiles.filter("n_lines > 1").count()
        log.info("%d users had several profile lines", n_duplicate_users)
        self.profiles.replace(profiles.select(*PROFILE_COLUMNS), **metadata)
        return LoadResult(self.profiles.read(), n_bad_lines, n_duplicate_users)

    def upsert_profiles(self, lines: DataFrame) -> LoadResult:
        """Upsert profiles into the profile table, recording each row's outcome in ``change_kind``.

        The previous table version stays readable until the merged one is committed.
        """
        updates_df, bad_lines = split_profile_lines(lines)
        n_bad_lines = _quarantine_bad_lines(
            self.profile_quarantine, bad_lines, "profile"
        )
        merged_df = materialize(merge_profiles(self.profiles.read(), updates_df))
        require_unique_users(merged_df)
        self.profiles.replace(merged_df)
        return LoadResult(
            self.profiles.read(), n_bad_lines, updates_df.filter("n_lines > 1").count()
        )

    def _saved_feature_log(self, path: str, inputs: str, task: Task) -> DataFrame:
        if not self.action_log.holds(inputs=inputs):
            self.load_actions(read_lines(self._spark, path), inputs=inputs)
        actions = self.action_log.read()
        metadata = {"inputs": inputs, "purchase": task.purchase_type}
        extract, activity = run_concurrently(
            self._spark,
            lambda: self.saved_extract(actions, task.category, inputs),
            lambda: self.activity.ensure(
                lambda: daily_activity(actions, task), **metadata
            ),
        )
        return build_feature_log(extract, activity, task)

    def _saved_profiles(self, path: str, inputs: str) -> DataFrame:
        if not self.profiles.holds(inputs=inputs):
            self.load_profiles(read_lines(self._spark, path), inputs=inputs)
        return self.profiles.read()


def _build_category_extract(actions: DataFrame, category: int) -> DataFrame:
    return with_action_date(
        filter_by_category(actions.select(*ACTION_COLUMNS), category)
    )


def _quarantine_bad_lines(
    table: VersionedTable, bad_lines: DataFrame, record_type: str
) -> int:
    table.replace(bad_lines)
    n_lines = table.read().count()
    log.log(
        logging.WARNING if n_lines else logging.INFO,
        "quarantined %d %s lines",
        n_lines,
        record_type,
    )
    return n_lines
