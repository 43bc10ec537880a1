"""Logistic regression on per-user counts, fitted by MLlib and applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from profilecast.models.features import DECIMALS, get_distinct_applications


@dataclass(frozen=True)
class CountClassifier:
    """A classifier with per-class intercepts and weights over ``ln(1 + count)`` features."""

    features: Sequence[str]
    intercepts: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_names: Sequence[str], n_classes: int
    ) -> CountClassifier:
        """Fit a model to the ``label`` column, whose values range from 0 to ``n_classes - 1``.

        Rows with the same label and counts are aggregated into one weighted example. Each class
        also gets one all-zero pseudo-example, which keeps the fit finite when a class has no users.
        """
        observed_df = train_df.groupBy("label", *feature_names).count()
        prior_df = train_df.sparkSession.range(n_classes, numPartitions=1).selectExpr(
            "id AS label", *(f"0L AS {name}" for name in feature_names), "1L AS count"
        )
        weighted_df = observed_df.unionByName(prior_df).withColumn(
            "features", get_distinct_applications(feature_names)
        )
        estimator = LogisticRegression(
            family="multinomial", weightCol="count", regParam=0.01
        )
        model = estimator.setTol(1e-4).fit(weighted_df)
        return cls(
            feature_names,
            model.interceptVector.toArray().round(DECIMALS),
            model.coefficientMatrix.toArray().round(DECIMALS),
        )

    def with_probabilities(self, users_df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column with the softmax probability of each class."""
        classes = range(len(self.intercepts))
        # Subtract the maximum logit to prevent overflow in exp().
        exp_logit_exprs = ", ".join(
            f"exp(_logits[{i}] - array_max(_logits))" for i in classes
        )
        denominator_expr = " + ".join(f"_odds[{i}]" for i in classes)
        probability_exprs = ", ".join(
            f"_odds[{i}] / ({denominator_expr})" for i in classes
        )
        return (
            users_df.withColumn(
                "_logits", expr(f"array({', '.join(map(self._logit, classes))})")
            )
            .withColumn("_odds", expr(f"array({exp_logit_exprs})"))
            .withColumn("probabilities", expr(f"array({probability_exprs})"))
            .drop("_logits", "_odds")
        )

    def _logit(self, label: int) -> str:
        feature_weights = zip(self.features, self.weights[label])
        terms = (f"{weight}D * log1p({name})" for name, weight in feature_weights)
        return " + ".join([f"{self.intercepts[label]}D", *terms])
