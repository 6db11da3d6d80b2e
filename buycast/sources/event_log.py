"""Adapter that maps an arbitrary event table to the action schema."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from buycast.settings import Task

_DEFAULT_CATEGORY = 0


@dataclass(frozen=True)
class EventLog:
    """Column and event type mapping for an event table.

    Attributes:
        vocabulary: Event types to count individually, matched exactly. They map to action types
            1, 2, ... in this order; any other type only counts as activity.
        purchase: The event type that represents a purchase.
        item_column: The product ID column, if the table has one.
        category_column: The category code column. If omitted, all events are in the target category.
    """

    user_column: str
    time_column: str
    type_column: str
    vocabulary: tuple[str | int, ...]
    purchase: str | int
    item_column: str | None = None
    category_column: str | None = None

    def __post_init__(self) -> None:
        if self.purchase not in self.vocabulary:
            raise ValueError(
                f"the purchase code {self.purchase!r} is not in the vocabulary"
            )

    def as_actions(self, events_df: DataFrame) -> DataFrame:
        vocabulary = array(*map(lit, self.vocabulary))
        item = col(self.item_column) if self.item_column else lit(None)
        category = (
            col(self.category_column)
            if self.category_column
            else lit(_DEFAULT_CATEGORY)
        )
        return events_df.select(
            col(self.user_column).cast("bigint").alias("user_id"),
            item.cast("bigint").alias("sku_id"),
            col(self.time_column).cast("timestamp_ntz").alias("action_time"),
            array_position(vocabulary, col(self.type_column))
            .cast("int")
            .alias("action_type"),
            category.cast("int").alias("cate"),
        )

    def task(self, base_task: Task = Task()) -> Task:
        """Return a copy of ``base_task`` that uses the codes produced by ``as_actions``."""
        action_codes = tuple(range(1, len(self.vocabulary) + 1))
        purchase_code = self.vocabulary.index(self.purchase) + 1
        return replace(
            base_task,
            category=base_task.category if self.category_column else _DEFAULT_CATEGORY,
            action_types=action_codes,
            purchase_type=purchase_code,
            ratio_types=tuple(code for code in action_codes if code != purchase_code),
        )
