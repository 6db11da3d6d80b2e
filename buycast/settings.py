"""Prediction task configuration and gradient-boosted tree hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from buycast.functions.time import Period


@dataclass(frozen=True)
class Task:
    """Configuration for predicting which recently active users buy in a category after a cutoff.

    A cutoff is a date, interpreted as midnight at the start of that day.

    Attributes:
        category: The target category. ``None`` treats each category as a separate target and adds
            ``cate`` to the key of every result.
        history_start: Start date for the full-history features.
        lookback_days: Users active in the category within this many days before a cutoff are
            candidates.
        horizon_days: Users who purchase within this many days from a cutoff are labelled positive.
        action_types: Action codes that are counted individually. Others only count as activity.
        purchase_type: The action code for a purchase.
        ratio_types: Action codes for which a conversion ratio is computed.
        day_windows: Trailing window lengths in days, in addition to the last day.
        item_windows: The day windows for which product-level statistics are also computed.
        hour_windows: Trailing window lengths in hours.
    """

    category: int | None = 8
    history_start: date = date(2016, 2, 1)
    lookback_days: int = 30
    horizon_days: int = 5
    action_types: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    purchase_type: int = 4
    ratio_types: tuple[int, ...] = (1, 2, 5, 6)
    day_windows: tuple[int, ...] = (2, 3, 5, 7, 10, 15, 21, 30)
    item_windows: tuple[int, ...] = (5, 30)
    hour_windows: tuple[int, ...] = (4, 8, 16)

    def __post_init__(self) -> None:
        if not {self.purchase_type, *self.ratio_types} <= set(self.action_types):
            raise ValueError("purchase_type and ratio_types must be among action_types")
        if min(self.action_types) < 0:
            raise ValueError("action_types must not be negative")
        if not set(self.item_windows) <= set(self.day_windows):
            raise ValueError("item_windows must be among day_windows")
        if min(self.day_windows, default=2) < 2:
            raise ValueError("day_windows start at 2; the last day is always described")
        if min(self.lookback_days, self.horizon_days, *self.hour_windows) < 1:
            raise ValueError(
                "lookback_days, horizon_days and hour_windows must be positive"
            )

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> Task:
        """Create a task from parsed JSON, using defaults for missing attributes."""
        values = {
            name: tuple(v) if isinstance(v, list) else v for name, v in values.items()
        }
        if "history_start" in values:
            values["history_start"] = date.fromisoformat(values["history_start"])
        return cls(**values)

    @property
    def keys(self) -> list[str]:
        """The key columns that identify the entity being scored."""
        return ["cate", "user_id"] if self.category is None else ["user_id"]

    @property
    def is_target(self) -> str:
        return (
            "cate IS NOT NULL" if self.category is None else f"cate = {self.category}"
        )

    @property
    def is_purchase(self) -> str:
        return f"action_type = {self.purchase_type}"

    @property
    def count_names(self) -> list[str]:
        return [f"action_{code}" for code in self.action_types]

    @property
    def purchase_count_name(self) -> str:
        return f"action_{self.purchase_type}"

    def require_one_category(self) -> None:
        if self.category is None:
            raise ValueError(
                "this job ranks the users of one category; name it in the task"
            )

    def history(self, cutoff: date) -> Period:
        return Period(self.history_start, cutoff)

    def lookback(self, cutoff: date) -> Period:
        return Period.days_before(cutoff, self.lookback_days)

    def horizon(self, cutoff: date) -> Period:
        return Period.days_from(cutoff, self.horizon_days)

    def labels_end(self, cutoff: date) -> date:
        """Return the first cutoff at which the labels for ``cutoff`` are available."""
        return cutoff + timedelta(days=self.horizon_days)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees.

    Attributes:
        max_depth: Maximum depth of each tree.
        min_child_weight: Minimum sum of the log loss Hessian over a leaf's rows.
        n_trees: Number of trees in the ensemble.
        learning_rate: Weight of each tree after the first.
        feature_share: Fraction of features considered at each split.
        seed: Random seed for selecting features and split points.
    """

    max_depth: int = 5
    min_child_weight: int = 6
    n_trees: int = 20
    learning_rate: float = 0.2
    feature_share: float = 1.0
    seed: int = 0


BACKTEST_TREE_SETTINGS = TreeSettings(max_depth=5, min_child_weight=6)
FORECAST_TREE_SETTINGS = TreeSettings(max_depth=3, min_child_weight=4)
BACKTEST_LIST_SIZE = 710
FORECAST_LIST_SIZE = 1000
