"""Training and scoring sets: candidates, features and labels for multiple cutoffs in one plan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buycast.features.catalogue import (
    build_feature_blocks,
    build_feature_catalogue,
    build_day_block,
)
from buycast.features.feature_set import FeatureSet
from buycast.functions.columns import array_sql, to_aliased_columns
from buycast.operators.profiles import one_hot_encode_profiles, require_unique_users
from buycast.operators.skew import by_user
from buycast.operators.windows import TimeWindow, WindowGrid
from buycast.session import run_concurrently
from buycast.settings import Task


def training_set(
    actions: DataFrame,
    profiles: DataFrame,
    cutoffs: Sequence[date],
    task: Task = Task(),
) -> FeatureSet:
    """Build features and purchase labels for every candidate at each cutoff."""
    return _build_feature_set(
        actions, profiles, FeatureAssembler(cutoffs, task, labelled=True)
    )


def scoring_set(
    actions: DataFrame,
    profiles: DataFrame,
    cutoffs: Sequence[date],
    task: Task = Task(),
) -> FeatureSet:
    """Build features for every candidate at each cutoff, reading no data past the last cutoff."""
    return _build_feature_set(
        actions, profiles, FeatureAssembler(cutoffs, task, labelled=False)
    )


def _build_feature_set(
    actions: DataFrame, profiles: DataFrame, assembler: FeatureAssembler
) -> FeatureSet:
    grid = assembler.grid

    def find_candidates(relevant_df: DataFrame) -> DataFrame:
        return assembler.candidates(grid.spread(relevant_df))

    _, candidates_df = run_concurrently(
        actions.sparkSession,
        lambda: require_unique_users(profiles),
        lambda: by_user(
            grid.relevant(actions), find_candidates, row_weight=grid.fan_out()
        ),
    )
    return assembler.describe(assembler.rows(candidates_df, profiles).drop("n_actions"))


def _double_array_sql(columns: Iterable[str]) -> str:
    return array_sql(f"double({column})" for column in columns)


class FeatureAssembler:
    """Assembles the partial aggregates from ``grid`` into one row per cutoff and candidate.

    The candidate lookback and the label horizon are two additional windows in the grid, so the
    only join required is to the profiles.
    """

    def __init__(self, cutoffs: Sequence[date], task: Task, labelled: bool) -> None:
        self._task = task
        self._labelled = labelled
        self._blocks = {
            f"block_{i}": block for i, block in enumerate(build_feature_blocks(task))
        }
        self._lookback = build_day_block(task.lookback_days, task).window
        self._horizon = TimeWindow.next_days(task.horizon_days)
        windows = [block.window for block in self._blocks.values() if block.window]
        windows += [self._lookback, self._horizon] if labelled else [self._lookback]
        self.grid = WindowGrid(windows, cutoffs, task)

    def candidates(self, aggregates_df: DataFrame) -> DataFrame:
        """Return behavioural feature blocks for users active in each cutoff's lookback window."""
        return self._blocks_side_by_side(aggregates_df).filter("n_actions > 0")

    def rows(self, candidates_df: DataFrame, profiles: DataFrame) -> DataFrame:
        """Build ``FeatureSet`` rows plus ``n_actions``, the user's action count in the lookback."""
        profile_exprs = {
            c: _double_array_sql(b.measures)
            for c, b in self._blocks.items()
            if b.window is None
        }
        padded_exprs = (
            f"coalesce({column}, array_repeat(double(NULL), {len(block.measures)}))"
            for column, block in self._blocks.items()
        )
        label_exprs = ["if(purchases > 0, 1, 0) AS label"] if self._labelled else []
        features_expr = f"concat({', '.join(padded_exprs)}) AS features"
        profile_blocks_df = one_hot_encode_profiles(profiles).select(
            "user_id", *to_aliased_columns(**profile_exprs)
        )
        # Force a sort-merge join: based on file size, Spark would broadcast millions of wide rows.
        return candidates_df.join(
            profile_blocks_df.hint("merge"), "user_id", "left"
        ).selectExpr(
            "cutoff", *self._task.keys, features_expr, "n_actions", *label_exprs
        )

    def describe(self, df: DataFrame) -> FeatureSet:
        return FeatureSet(
            df, build_feature_catalogue(self._task), self.grid.cutoffs, self._task
        )

    def _blocks_side_by_side(self, aggregates_df: DataFrame) -> DataFrame:
        """Pivot to one row per cutoff and user, with an array column for each windowed block."""
        windowed_blocks = {
            column: block for column, block in self._blocks.items() if block.window
        }
        columns = {
            column: (
                block.window,
                _double_array_sql(self.grid.measures[name] for name in block.measures),
            )
            for column, block in windowed_blocks.items()
        }
        columns["n_actions"] = (self._lookback, "n_actions")
        if self._labelled:
            columns["purchases"] = (self._horizon, self._task.purchase_count_name)
        pivoted_df = self.grid.side_by_side(
            self.grid.per_window(aggregates_df), columns
        )
        if self._task.category is not None:
            return pivoted_df
        # All-category blocks are in the null-category row; copy them to each category's row.
        return pivoted_df.withColumns(
            {
                column: expr(
                    f"first({column}, true) OVER (PARTITION BY cutoff, user_id)"
                )
                for column, block in windowed_blocks.items()
                if block.window.all_categories
            }
        )
