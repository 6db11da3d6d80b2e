"""Feature diagnostics to run before training the forecast model."""

from pyspark.sql import DataFrame, SparkSession

from buycast.features.assembly import scoring_set, training_set
from buycast.features.feature_set import FeatureSet
from buycast.queries import shop
from buycast.reports import feature_checks


def _build_training_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    return training_set(
        *shop.read_actions_and_profiles(spark, data_dir), [shop.FORECAST_TRAIN_CUTOFF]
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics to detect empty, constant, infinite or extreme features."""
    return feature_checks.summary(_build_training_set(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature, for bin edges and outlier thresholds."""
    return feature_checks.compute_quantiles(
        _build_training_set(spark, data_dir), (1, 10, 25, 50, 75, 90, 99)
    )


def feature_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC against the purchase label."""
    return feature_checks.compute_feature_auc(_build_training_set(spark, data_dir))


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature pairs with high rank correlation, so that redundant windows can be pruned."""
    return feature_checks.find_correlated_pairs(_build_training_set(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring cutoffs."""
    cutoffs = (shop.FORECAST_TRAIN_CUTOFF, shop.FORECAST_CUTOFF)
    features = scoring_set(*shop.read_actions_and_profiles(spark, data_dir), cutoffs)
    return feature_checks.drift(features, *cutoffs)
