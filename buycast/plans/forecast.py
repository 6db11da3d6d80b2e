"""Forecast pipeline: train on the latest known labels, rank candidates and write the submission."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from buycast.features.assembly import training_set
from buycast.features.feature_set import FeatureSet
from buycast.functions.time import timestamp_literal
from buycast.models.boosted_trees import PurchaseModel, train
from buycast.models.fitting import require_no_label_leakage
from buycast.models.inspection import get_top_contributions
from buycast.operators.ranking import select_top_k, with_ranks
from buycast.plans.datasets import DatasetStore
from buycast.plans.ingest import FeatureInputs, Warehouse
from buycast.settings import (
    FORECAST_LIST_SIZE,
    FORECAST_TREE_SETTINGS,
    Task,
    TreeSettings,
)
from buycast.sources.scratch import materialize
from buycast.sources.submission import with_placeholder_sku, write_submission
from buycast.sources.table import VersionedTable


@dataclass(frozen=True)
class Forecast:
    """Trains at ``train_cutoff`` and predicts the top ``list_size`` buyers at ``score_cutoff``."""

    train_cutoff: date
    score_cutoff: date
    list_size: int = FORECAST_LIST_SIZE
    trees: TreeSettings = FORECAST_TREE_SETTINGS
    task: Task = Task()

    def __post_init__(self) -> None:
        self.task.require_one_category()
        require_no_label_leakage(
            self.task.labels_end(self.train_cutoff), self.score_cutoff
        )

    def from_tables(
        self, actions: DataFrame, profiles: DataFrame, submission_path: str
    ) -> DataFrame:
        """Write the submission file, and return its users with their ``place`` and ``prob``."""
        top_k_df = self._top_list(*self.fit(actions, profiles))
        write_submission(top_k_df, submission_path)
        return with_placeholder_sku(top_k_df).select(
            "place", "user_id", "sku_id", "prob"
        )

    def explain(
        self, actions: DataFrame, profiles: DataFrame, n_reasons: int = 3
    ) -> DataFrame:
        """Return the features that most increased and decreased each top-k user's log odds."""
        model, candidates = self.fit(actions, profiles)
        top_k_df = self._top_list(model, candidates)
        features_df = materialize(
            candidates.rows.join(broadcast(top_k_df), "user_id", "semi")
        )
        contributions_df = get_top_contributions(
            model, replace(candidates, rows=features_df), n_reasons
        ).drop("cutoff")
        return top_k_df.select("user_id", "place", "prob").join(
            contributions_df, "user_id", "left"
        )

    def from_files(
        self,
        spark: SparkSession,
        action_files: str,
        profile_files: str,
        output_dir: str,
    ) -> DataFrame:
        """Go from raw files to ``<output>/submission.csv``, and return every candidate's place.

        The log, the extract, the profiles, both sets and the scores are saved under ``output``. A
        restart reuses each stage that was completed for the same input files and settings.
        """
        inputs = Warehouse(spark, output_dir).feature_inputs(
            action_files, profile_files, self.task
        )
        ranked_df = VersionedTable(
            spark, f"{output_dir}/scores/{self.score_cutoff}"
        ).ensure(
            lambda: self._rank(inputs, output_dir),
            train_cutoff=self.train_cutoff,
            trees=asdict(self.trees),
            task=asdict(self.task),
            inputs=inputs.state,
        )
        ranked_df = with_placeholder_sku(ranked_df).withColumn(
            "submitted", col("place") <= self.list_size
        )
        write_submission(ranked_df.filter("submitted"), f"{output_dir}/submission.csv")
        return ranked_df.select("user_id", "sku_id", "prob", "place", "submitted")

    def fit(
        self, actions: DataFrame, profiles: DataFrame
    ) -> tuple[PurchaseModel, FeatureSet]:
        """Train a model at the training cutoff, and return it with the candidates to score."""
        history_df = actions.filter(
            f"action_time < {timestamp_literal(self.score_cutoff)}"
        )
        cutoffs = [self.train_cutoff, self.score_cutoff]
        feature_set = training_set(
            history_df, profiles, cutoffs, self.task
        ).materialized()
        candidates = feature_set.at(self.score_cutoff)
        model = train(feature_set.at(self.train_cutoff), self.trees)
        return model, replace(candidates, rows=candidates.rows.drop("label"))

    def _top_list(self, model: PurchaseModel, candidates: FeatureSet) -> DataFrame:
        """Score the candidates and return the top ``list_size``.

        Only IDs and probabilities are sent to the task that merges each partition's top rows.
        """
        scores = model.score(candidates).select("user_id", "prob")
        return materialize(select_top_k(scores, "prob", self.list_size))

    def _rank(self, inputs: FeatureInputs, output_dir: str) -> DataFrame:
        train_set, candidates = DatasetStore(output_dir, inputs.state, self.task).sets(
            inputs.actions, inputs.profiles, [self.train_cutoff], [self.score_cutoff]
        )
        scores = (
            train(train_set, self.trees).score(candidates).select("user_id", "prob")
        )
        return with_ranks(materialize(scores), "prob")
