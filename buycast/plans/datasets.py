"""Training sets, scoring sets and ground-truth purchases, each computed once and then reloaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from buycast.features.assembly import scoring_set, training_set
from buycast.features.feature_set import FeatureSet
from buycast.functions.time import Period, date_literal
from buycast.operators.slices import filter_target_purchases
from buycast.session import run_concurrently
from buycast.settings import Task
from buycast.sources.table import VersionedTable


class DatasetStore:
    """Stores datasets under one root directory.

    A saved dataset is reused if it is complete and was built for the same task and ``inputs``, a
    version identifier for the source tables such as a fingerprint of their files.
    """

    def __init__(self, root: str, inputs: str, task: Task = Task()) -> None:
        self._root = root
        self._task = task
        self._notes = {"task": asdict(task), "inputs": inputs}

    def sets(
        self,
        actions: DataFrame,
        profiles: DataFrame,
        training: Sequence[date] = (),
        scoring: Sequence[date] = (),
    ) -> list[FeatureSet]:
        """Return one dataset per cutoff: labelled ``training`` sets, then unlabelled ``scoring`` sets.

        Missing datasets are built in one pass. Each is saved under its cutoff with one named
        column per feature, and its columns are validated against the catalogue on read.
        """
        spark, task = actions.sparkSession, self._task
        specs = [
            (cutoff, f"training_sets/{cutoff}_{task.horizon_days}d", True)
            for cutoff in training
        ]
        specs += [(cutoff, f"scoring_sets/{cutoff}", False) for cutoff in scoring]
        requested = [
            (cutoff, VersionedTable(spark, f"{self._root}/{path}"), labelled)
            for cutoff, path, labelled in specs
        ]

        def save_dataset(cutoff: date, table: VersionedTable, labelled: bool) -> None:
            features_df = feature_set.at(cutoff).to_columns()
            table.replace(
                features_df if labelled else features_df.drop("label"), **self._notes
            )

        if missing := [
            entry for entry in requested if not entry[1].holds(**self._notes)
        ]:
            cutoffs, _, label_flags = zip(*missing, strict=True)
            build_fn = training_set if any(label_flags) else scoring_set
            feature_set = build_fn(actions, profiles, sorted(set(cutoffs)), task)
            feature_set = (
                feature_set.materialized() if len(missing) > 1 else feature_set
            )
            run_concurrently(
                spark, *(partial(save_dataset, *entry) for entry in missing)
            )
        return [
            FeatureSet.from_columns(table.read(), [cutoff], task)
            for cutoff, table, _ in requested
        ]

    def truth(self, actions: DataFrame, start: date, end: date) -> DataFrame:
        """Return one row per target-category purchase in ``[start, end)``, including repeats."""

        def build_ground_truth() -> DataFrame:
            return filter_target_purchases(
                actions, Period(start, end), self._task
            ).selectExpr(
                f"{date_literal(start)} AS window_start",
                f"{date_literal(end)} AS window_end",
                *self._task.keys,
            )

        table = VersionedTable(
            actions.sparkSession, f"{self._root}/truth/{start}_{end}"
        )
        return table.ensure(build_ground_truth, **self._notes)
