"""A training or scoring dataset with its feature metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import groupby, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buycast.errors import FeatureMismatchError
from buycast.features.catalogue import Feature, build_feature_catalogue
from buycast.functions.columns import array_sql
from buycast.functions.time import cutoff_predicate
from buycast.settings import Task
from buycast.sources.scratch import materialize


def require_same_features(
    actual: Sequence[Sequence[str]], wanted: Sequence[Sequence[str]]
) -> None:
    """Raise ``FeatureMismatchError`` unless two feature lists match in names, types and order."""
    pairs = zip_longest((tuple(f[:2]) for f in actual), (tuple(f[:2]) for f in wanted))
    for index, (actual_feature, expected_feature) in enumerate(pairs):
        if actual_feature != expected_feature:
            raise FeatureMismatchError(
                f"feature {index} is {actual_feature}, but {expected_feature} was expected"
            )


@dataclass(frozen=True)
class FeatureSet:
    """A feature dataset with one row per cutoff and candidate.

    Attributes:
        rows: ``cutoff``, the task's keys, ``features`` and, in a training set, ``label``. The
            features are packed into one ``array<double>``, preserving nulls and infinities,
            because Spark disables whole-stage codegen for rows with hundreds of columns.
        features: The feature definition for each array index.
    """

    rows: DataFrame
    features: tuple[Feature, ...]
    cutoffs: tuple[date, ...]
    task: Task

    @classmethod
    def from_columns(
        cls, df: DataFrame, cutoffs: Sequence[date], task: Task
    ) -> FeatureSet:
        """Validate ``to_columns`` output against the task's catalogue and pack its features."""
        features = build_feature_catalogue(task)
        keys = ["cutoff", *task.keys]
        label_columns = [name for name in df.columns if name == "label"]
        require_same_features(
            [c for c in df.dtypes if c[0] not in keys + label_columns], features
        )
        features_expr = array_sql(f"double(`{feature.name}`)" for feature in features)
        packed_df = df.selectExpr(*keys, f"{features_expr} AS features", *label_columns)
        return cls(packed_df, features, tuple(cutoffs), task)

    @property
    def keys(self) -> list[str]:
        return ["cutoff", *self.task.keys]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def name_at(self, index_expr: str) -> str:
        """Return SQL for the feature name at a zero-based index."""
        return f"{array_sql(map(repr, self.names))}[{index_expr}]"

    def to_columns(self) -> DataFrame:
        """Unpack the feature array into one named, typed column per feature."""
        feature_exprs = (
            f"CAST(features[{index}] AS {feature.dtype}) AS `{feature.name}`"
            for index, feature in enumerate(self.features)
        )
        label_columns = [name for name in self.rows.columns if name == "label"]
        return self.rows.selectExpr(*self.keys, *feature_exprs, *label_columns)

    def at(self, *cutoffs: date) -> FeatureSet:
        """Filter the feature set to a subset of its cutoffs."""
        if not set(cutoffs) <= set(self.cutoffs):
            raise ValueError(
                f"the set was built for {self.cutoffs}, not for all of {cutoffs}"
            )
        return replace(
            self, rows=self.rows.filter(cutoff_predicate(*cutoffs)), cutoffs=cutoffs
        )

    def without(self, family: str) -> FeatureSet:
        """Return a copy with the given feature family dropped."""
        slices, start = [], 1
        for is_retained, group in groupby(
            feature.family != family for feature in self.features
        ):
            length = len(list(group))
            if is_retained:
                slices.append(f"slice(features, {start}, {length})")
            start += length
        df = self.rows.withColumn("features", expr(f"concat({', '.join(slices)})"))
        retained_features = tuple(
            feature for feature in self.features if feature.family != family
        )
        return replace(self, rows=df, features=retained_features)

    def materialized(self) -> FeatureSet:
        return replace(self, rows=materialize(self.rows))
