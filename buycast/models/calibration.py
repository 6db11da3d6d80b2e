"""Calibrate class-weighted model scores to purchase probabilities with Platt scaling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buycast.models.fitting import ClassBalance, repartition_for_training

# Light regularization keeps the slope finite when the scores separate the classes perfectly.
SLOPE_PENALTY = 1e-4


def _log_odds(prob_col: str) -> str:
    clipped = f"least(greatest({prob_col}, 1e-12), 1 - 1e-12)"
    return f"ln({clipped} / (1 - {clipped}))"


@dataclass(frozen=True)
class Calibration:
    """A logistic function of a score's log odds. The slope is non-negative to preserve ranking."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Fit on the ``prob`` and ``label`` of held-out rows, without class weights."""
        balance = ClassBalance.of(scored)
        features = array_to_vector(expr(f"array({_log_odds('prob')})")).alias(
            "features"
        )
        examples = repartition_for_training(
            scored.select("user_id", "label", features), ["user_id"], balance.n_rows
        )
        model = LogisticRegression(
            regParam=SLOPE_PENALTY,
            lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0]),
        ).fit(examples)
        return cls(float(model.coefficients[0]), model.intercept)

    def apply(self, scored: DataFrame) -> DataFrame:
        """Rename ``prob`` to ``raw_prob`` and add the calibrated probability as ``prob``."""
        margin = f"{self.slope!r}D * {_log_odds('raw_prob')} + {self.intercept!r}D"
        calibrated = expr(f"1 / (1 + exp(-({margin})))")
        return scored.withColumnRenamed("prob", "raw_prob").withColumn(
            "prob", calibrated
        )
