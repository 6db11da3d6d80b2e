"""Model inspection: feature importances, loss curves and per-user feature contributions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, posexplode

from buycast.features.feature_set import FeatureSet
from buycast.functions.columns import to_aliased_columns
from buycast.models.boosted_trees import PurchaseModel, with_feature_vector
from buycast.operators.frames import create_small_dataframe
from buycast.sources.scratch import new_scratch_path

_CONTRIBUTION_COLUMNS = ("feature", "feature_value", "contribution", "base_log_odds")


def compute_feature_importances(spark: SparkSession, model: PurchaseModel) -> DataFrame:
    """Return each feature's normalized split gain, in descending order."""
    importances = zip(model.features, model.trees.featureImportances.toArray().tolist())
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0].name))
    return create_small_dataframe(
        spark,
        (
            (f.name, f.family, importance, rank)
            for rank, (f, importance) in enumerate(ranked, start=1)
        ),
        "feature string, feature_block string, importance double, place bigint",
    )


def compute_loss_curve(
    model: PurchaseModel, train_set: FeatureSet, valid_set: FeatureSet
) -> DataFrame:
    """Return the weighted training loss and unweighted out-of-time validation loss per iteration."""
    n_valid = valid_set.rows.count()
    if not n_valid:
        raise ValueError(
            f"there are no candidates to validate on at {valid_set.cutoffs}"
        )
    train_losses = model.losses(train_set, weighted=True)
    valid_losses = model.losses(valid_set, weighted=False)
    best_iteration = valid_losses.index(min(valid_losses))
    return create_small_dataframe(
        train_set.rows.sparkSession,
        (
            (
                i + 1,
                model.balance.n_rows,
                n_valid,
                train_loss,
                valid_loss,
                i == best_iteration,
            )
            for i, (train_loss, valid_loss) in enumerate(
                zip(train_losses, valid_losses)
            )
        ),
        "n_trees int, n_train bigint, n_valid bigint, train_loss double, valid_loss double, "
        "is_best boolean",
    )


def compute_feature_contributions(model: PurchaseModel, users: FeatureSet) -> DataFrame:
    """Compute each feature's contribution to each user's log odds, relative to ``base_log_odds``.

    At each split on a user's decision path, the change in expected output is attributed to the
    split feature. A user's contributions plus the base value sum to the log odds of their score.
    Features that appear on none of the user's decision paths are omitted.
    """
    spark = users.rows.sparkSession
    base_log_odds, split_rows = 0.0, []
    for tree_id, (weight, nodes) in enumerate(
        zip(model.trees.treeWeights, _load_tree_nodes(spark, model))
    ):
        # The ensemble's output is half the log odds.
        base_log_odds += 2 * weight * nodes[0].prediction
        for leaf_index, path in enumerate(_iter_leaf_paths(nodes, nodes[0])):
            split_rows += [
                (tree_id, leaf_index, feature_index, 2 * weight * delta)
                for feature_index, delta in path
            ]
    split_contributions = create_small_dataframe(
        spark, split_rows, "tree int, leaf double, position int, change double"
    )
    with_leaves = (
        model.trees.copy()
        .setLeafCol("leaves")
        .transform(with_feature_vector(users.rows))
    )
    leaves = posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    return (
        with_leaves.select(*users.keys, "features", leaves)
        .join(broadcast(split_contributions), ["tree", "leaf"])
        .groupBy(*users.keys, *to_aliased_columns(feature=users.name_at("position")))
        .agg(
            *to_aliased_columns(
                feature_value="first(features[position])", contribution="sum(change)"
            )
        )
        .withColumn("base_log_odds", lit(base_log_odds))
    )


def get_top_contributions(
    model: PurchaseModel, users: FeatureSet, top_n: int = 3
) -> DataFrame:
    """Return each user's top features per direction (``raised``, ``lowered``).

    ``strength`` is the rank by absolute contribution within a direction.
    """
    rank_sql = f"""row_number() OVER (
        PARTITION BY {", ".join(users.keys)}, direction ORDER BY abs(contribution) DESC, feature)"""
    return (
        compute_feature_contributions(model, users)
        .filter("contribution <> 0")
        .withColumn("direction", expr("if(contribution > 0, 'raised', 'lowered')"))
        .withColumn("strength", expr(rank_sql))
        .filter(f"strength <= {top_n}")
        .select(*users.keys, "direction", "strength", *_CONTRIBUTION_COLUMNS)
    )


def _load_tree_nodes(spark: SparkSession, model: PurchaseModel) -> list[dict[int, Row]]:
    """Load each tree's nodes, keyed by ID. PySpark exposes them only through a saved model."""
    folder = new_scratch_path(spark, "tree-nodes")
    model.trees.save(folder)
    trees: dict[int, dict[int, Row]] = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{folder}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree_id][node.id] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def _iter_leaf_paths(
    nodes: dict[int, Row], node: Row
) -> Iterator[list[tuple[int, float]]]:
    """Yield each path from ``node`` to a leaf, left to right.

    A path has one (feature index, prediction delta) pair per split.
    """
    if node.leftChild < 0:
        yield []
        return
    for child in (nodes[node.leftChild], nodes[node.rightChild]):
        step = (node.split.featureIndex, child.prediction - node.prediction)
        for subpath in _iter_leaf_paths(nodes, child):
            yield [step, *subpath]
