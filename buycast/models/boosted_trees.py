"""The purchase model: class-weighted gradient-boosted trees."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from buycast.errors import FeatureMismatchError
from buycast.features.catalogue import Feature
from buycast.features.feature_set import FeatureSet, require_same_features
from buycast.models.fitting import (
    ClassBalance,
    repartition_for_training,
    purchase_probability,
    require_no_label_leakage,
)
from buycast.operators.candidates import NEGATIVES_PER_POSITIVE
from buycast.settings import Task, TreeSettings
from buycast.sources.table import VersionStore

# MLlib trees require finite values. Features are non-negative, so these sentinels put missing
# values below all other values and infinite ratios above them, where a split can isolate them.
MISSING_SENTINEL = -1.0
INFINITY_SENTINEL = 1e18

# Positive rate after class weighting, regardless of training set size.
BASE_RATE = 1 / (NEGATIVES_PER_POSITIVE + 1)


def min_leaf_rows(min_child_weight: float) -> int:
    """Approximate a minimum Hessian sum per leaf, which MLlib lacks, with a minimum row count.

    A row with probability p contributes p(1 - p), so one unit is about 18 rows at the base rate.
    """
    return max(1, round(min_child_weight / (BASE_RATE * (1 - BASE_RATE))))


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add a ``vector`` column holding ``features`` as an MLlib vector of finite values."""
    finite_features_sql = f"transform(features, value -> least(coalesce(value, {MISSING_SENTINEL}D), {INFINITY_SENTINEL}D))"
    return df.withColumn("vector", array_to_vector(expr(finite_features_sql)))


def train(
    train_set: FeatureSet, settings: TreeSettings = TreeSettings()
) -> PurchaseModel:
    """Fit the model on a full labelled set. The set is scanned twice, so prefer to materialize it."""
    balance = ClassBalance.of(train_set.rows)
    examples = (
        with_feature_vector(train_set.rows)
        .drop("features")
        .withColumn("weight", balance.weight())
    )
    classifier = GBTClassifier(
        featuresCol="vector",
        weightCol="weight",
        maxDepth=settings.max_depth,
        minInstancesPerNode=min_leaf_rows(settings.min_child_weight),
        maxIter=settings.n_trees,
        stepSize=settings.learning_rate,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=settings.seed,
    )
    trees = classifier.fit(
        repartition_for_training(examples, train_set.keys, balance.n_rows)
    )
    return PurchaseModel(
        trees, train_set.features, train_set.cutoffs, train_set.task, settings, balance
    )


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted tree ensemble and its training metadata."""

    trees: GBTClassificationModel
    features: tuple[Feature, ...]
    train_cutoffs: tuple[date, ...]
    task: Task
    settings: TreeSettings
    balance: ClassBalance

    @property
    def labels_end(self) -> date:
        """The end of the training label window, which is the earliest valid scoring cutoff."""
        return self.task.labels_end(max(self.train_cutoffs))

    def score(self, candidates: FeatureSet) -> DataFrame:
        """Add ``prob`` to every row.

        Raises if the features or task differ from the model's, or a cutoff precedes ``labels_end``.
        """
        require_same_features(candidates.features, self.features)
        if candidates.task != self.task:
            raise FeatureMismatchError(
                f"the model is for {self.task}, not for {candidates.task}"
            )
        require_no_label_leakage(self.labels_end, min(candidates.cutoffs))
        scored = self.trees.transform(with_feature_vector(candidates.rows))
        return scored.select(*candidates.rows.columns, purchase_probability())

    def losses(self, labelled_set: FeatureSet, weighted: bool) -> list[float]:
        """Return the mean log loss after each boosting iteration."""
        weight = self.balance.weight() if weighted else lit(1.0)
        examples = with_feature_vector(labelled_set.rows).withColumn("weight", weight)
        # MLlib reports the deviance, which is twice the log loss.
        return [deviance / 2 for deviance in self.trees.evaluateEachIteration(examples)]

    def save(self, spark: SparkSession, path: str, **notes: Any) -> None:
        """Save the model as a new version at ``path``, published only once fully written."""
        store = VersionStore(spark, path)
        version = store.next_number()
        self.trees.save(f"{store.folder(version)}/trees")
        store.publish(
            version,
            features=self.features,
            train_cutoffs=self.train_cutoffs,
            task=asdict(self.task),
            settings=asdict(self.settings),
            balance=asdict(self.balance),
            notes=notes,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PurchaseModel:
        """Load the latest published model version from ``path``."""
        store = VersionStore(spark, path)
        metadata = store.latest()
        if metadata is None:
            raise FileNotFoundError(f"no complete model at {path}")
        return cls(
            GBTClassificationModel.load(f"{store.folder(metadata['version'])}/trees"),
            tuple(Feature(*feature) for feature in metadata["features"]),
            tuple(map(date.fromisoformat, metadata["train_cutoffs"])),
            Task.from_json(metadata["task"]),
            TreeSettings(**metadata["settings"]),
            ClassBalance(**metadata["balance"]),
        )
