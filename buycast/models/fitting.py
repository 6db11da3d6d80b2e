"""Shared training utilities: leakage and class checks, class weights and partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from buycast.errors import LeakageError, MissingClassError
from buycast.operators.candidates import NEGATIVES_PER_POSITIVE
from buycast.sources.scratch import materialize

MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 200_000
TASKS_FOR_SMALL_SETS = 8


def require_no_label_leakage(labels_end: date, score_cutoff: date) -> None:
    """Raise ``LeakageError`` if the training label window extends past the scoring cutoff."""
    if labels_end > score_cutoff:
        raise LeakageError(
            f"the training labels end on {labels_end}, after the scoring cutoff {score_cutoff}"
        )


@dataclass(frozen=True)
class ClassBalance:
    """Positive and negative row counts of a training set."""

    n_positive: int
    n_negative: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassBalance:
        """Count rows per class, raising ``MissingClassError`` if either class is absent."""
        balance = cls(
            *df.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
        )
        if not (balance.n_positive and balance.n_negative):
            raise MissingClassError(
                f"training needs both classes, but has {balance.n_positive} positive and "
                f"{balance.n_negative} negative labels; check the cutoff and the category"
            )
        return balance

    @property
    def n_rows(self) -> int:
        return self.n_positive + self.n_negative

    @property
    def positive_weight(self) -> float:
        return self.n_negative / NEGATIVES_PER_POSITIVE / self.n_positive

    def weight(self) -> Column:
        return expr(f"if(label = 1, {self.positive_weight!r}D, 1D)")


def repartition_for_training(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Repartition evenly, sort and checkpoint so that the row layout depends only on the data.

    MLlib samples and aggregates per partition, so this makes a seeded fit reproducible
    regardless of input partitioning or cluster size.
    """
    n_partitions = max(
        min(math.ceil(n_rows / MIN_ROWS_PER_TASK), TASKS_FOR_SMALL_SETS),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    return materialize(df.repartition(n_partitions, *keys).sortWithinPartitions(*keys))


def purchase_probability() -> Column:
    """Extract the positive-class probability from MLlib classifier output as ``prob``."""
    return vector_to_array("probability")[1].alias("prob")
