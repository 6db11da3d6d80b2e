"""Train a model once and score later cutoffs in separate runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from buycast.features.assembly import scoring_set, training_set
from buycast.models.boosted_trees import PurchaseModel, train
from buycast.models.fitting import require_no_label_leakage
from buycast.operators.ranking import with_ranks
from buycast.settings import Task, TreeSettings
from buycast.sources.scratch import materialize
from buycast.sources.table import VersionedTable


def train_and_save(
    actions: DataFrame,
    profiles: DataFrame,
    cutoffs: Sequence[date],
    model_path: str,
    tree_settings: TreeSettings = TreeSettings(),
    task: Task = Task(),
) -> PurchaseModel:
    """Train on the combined data of ``cutoffs``; save the model with its features and cutoffs."""
    model = train(
        training_set(actions, profiles, cutoffs, task).materialized(), tree_settings
    )
    model.save(actions.sparkSession, model_path)
    return model


def score_with_saved_model(
    actions: DataFrame,
    profiles: DataFrame,
    cutoffs: Sequence[date],
    model_path: str,
    scores_path: str,
) -> DataFrame:
    """Write ``prob`` and ``place`` for each cutoff's candidates and return the saved rows.

    Partitions for other cutoffs at ``scores_path`` are left unchanged.
    """
    spark = actions.sparkSession
    model = PurchaseModel.load(spark, model_path)
    require_no_label_leakage(model.labels_end, min(cutoffs))
    candidates = scoring_set(actions, profiles, cutoffs, model.task)
    scores = materialize(model.score(candidates).select(*candidates.keys, "prob"))
    group_keys = [key for key in candidates.keys if key != "user_id"]
    table = VersionedTable(spark, scores_path, partition_by="cutoff")
    table.replace_partitions(with_ranks(scores, "prob", by=group_keys), cutoffs)
    return table.read(cutoffs)
