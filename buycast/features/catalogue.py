"""Feature definitions: names, order, data types and windows.

The catalogue depends only on the task, never on the data, so datasets built at different cutoffs
always share a schema. The default task has 194 behavioural features and 12 profile indicators.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from buycast.operators.profiles import get_one_hot_column_names
from buycast.operators.tallies import conversion_ratio_exprs, item_statistic_exprs
from buycast.operators.windows import TimeWindow
from buycast.settings import Task

FEATURE_FAMILIES = ("day", "hour", "profile", "cumulative", "all_cate")
DAY_MEASURES = ("active_days", "buy_days")
RECENCY_MEASURES = ("active_last", "buy_last")


class Feature(NamedTuple):
    name: str
    dtype: str
    family: str


@dataclass(frozen=True)
class FeatureBlock:
    """Contiguous features for one window, or for the profile if ``window`` is ``None``.

    All features in a block are null if the user has no actions in its window or, for the profile
    block, no profile.
    """

    family: str
    prefix: str
    window: TimeWindow | None
    measures: tuple[str, ...]

    @property
    def features(self) -> list[Feature]:
        return [
            Feature(self.prefix + m, self._dtype(m), self.family) for m in self.measures
        ]

    def _dtype(self, measure: str) -> str:
        if self.window is None:
            return "int"
        return "double" if measure.endswith(("_ratio", "_avg", "_var")) else "bigint"


def build_last_day_block(task: Task) -> FeatureBlock:
    window = TimeWindow.last_days(1, by_item=True)
    return FeatureBlock(
        "day",
        "1_day_user_",
        window,
        (*task.count_names, "active_hours", "product_nums"),
    )


def build_day_block(days: int, task: Task) -> FeatureBlock:
    window = TimeWindow.last_days(days, by_item=days in task.item_windows)
    item_stats = item_statistic_exprs(task) if window.by_item else ()
    return FeatureBlock(
        "day",
        f"{days}_day_user_",
        window,
        (*task.count_names, *item_stats, *DAY_MEASURES),
    )


def build_hour_block(hours: int, task: Task) -> FeatureBlock:
    """Build the feature block for a trailing hour window.

    ``active_hours`` counts distinct hours of the day, so it is at most 24 even in longer windows.
    """
    window = TimeWindow(hours_before=hours)
    return FeatureBlock(
        "hour", f"{hours}_h_user_", window, (*task.count_names, "active_hours")
    )


def build_profile_block() -> FeatureBlock:
    """Build the one-hot block for age and membership level. Sex is deliberately excluded."""
    return FeatureBlock(
        "profile", "", None, tuple(get_one_hot_column_names("age", "user_lv_cd"))
    )


def build_cumulative_block(task: Task) -> FeatureBlock:
    measures = (
        *task.count_names,
        *conversion_ratio_exprs(task),
        *DAY_MEASURES,
        *RECENCY_MEASURES,
    )
    return FeatureBlock(
        "cumulative",
        "user_",
        TimeWindow(by_item=True),
        (*measures, *item_statistic_exprs(task)),
    )


def build_all_category_block() -> FeatureBlock:
    window = TimeWindow(all_categories=True)
    return FeatureBlock(
        "all_cate", "user_all_cate_", window, (*DAY_MEASURES, "active_last")
    )


def build_feature_blocks(task: Task) -> list[FeatureBlock]:
    """Build all feature blocks in model input order."""
    return [
        build_last_day_block(task),
        *(build_day_block(days, task) for days in task.day_windows),
        *(build_hour_block(hours, task) for hours in task.hour_windows),
        build_profile_block(),
        build_cumulative_block(task),
        build_all_category_block(),
    ]


def build_feature_catalogue(task: Task) -> tuple[Feature, ...]:
    return tuple(
        feature for block in build_feature_blocks(task) for feature in block.features
    )
