"""Linear models trained with Spark, stored as lake tables and scored with column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.rates import dot
from tenorlake.lake.store import Lake
from tenorlake.operators.regression import least_squares
from tenorlake.session import create_small_df

# Floating-point sums over partitions vary slightly between runs. Weights are rounded well above
# that noise level, so that the same input gives the same predictions.
_DECIMALS = 6
_REGULARIZATION = 1e-4
_TOLERANCE = 1e-4
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the prediction for a regression, or the log odds for a classifier."""
        return self.intercept + dot(self.weights, self.weights.values())

    def probability(self) -> Column:
        """Return a classifier's predicted probability of the positive class."""
        return 1 / (1 + F.exp(-self.score()))

    def save(self, lake: Lake, name: str) -> None:
        """Store the model as a table with one row per feature."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        lake.store(
            name,
            create_small_df(lake.spark, rows, "feature string, weight double").coalesce(
                1
            ),
        )

    @classmethod
    def load(cls, lake: Lake, name: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        weights = dict(lake.read(name).collect())
        return cls(weights.pop(_INTERCEPT), weights)


def train_regression(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a least-squares regression in one pass. Empty input gives an all-zero model."""
    fit = least_squares(
        train_df.withColumn("_label", label), [], features, "_label"
    ).first()
    return (
        _build_rounded_model(features, fit.intercept, fit.slopes)
        if fit
        else _build_zero_model(features)
    )


def train_classifier(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean label. A missing class gives an all-zero model."""
    labelled_df = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    if not labelled_df.agg(F.min("label") < F.max("label")).first()[0]:
        return _build_zero_model(features)
    fit = LogisticRegression(regParam=_REGULARIZATION, tol=_TOLERANCE).fit(labelled_df)
    return _build_rounded_model(
        features, fit.intercept, fit.coefficients.toArray().tolist()
    )


def _build_rounded_model(
    features: Sequence[str], intercept: float, weights: Sequence[float]
) -> LinearModel:
    rounded_weights = {
        name: round(w, _DECIMALS) for name, w in zip(features, weights, strict=True)
    }
    return LinearModel(round(intercept, _DECIMALS), rounded_weights)


def _build_zero_model(features: Sequence[str]) -> LinearModel:
    return LinearModel(0.0, dict.fromkeys(features, 0.0))
