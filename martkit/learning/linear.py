"""Linear models fitted with MLlib and scored with native column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and weights keyed by feature name, small enough to serialise as JSON."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    def __call__(self, features: Features) -> Column:
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    rows: DataFrame, features: Features, label: Column
) -> LinearModel:
    """Fit a ridge regression on rows with a non-null label."""
    mean_label = F.coalesce(F.avg("label"), F.lit(0.0))
    return _fit(LinearRegression(solver="normal"), rows, features, label, mean_label)


def fit_log_odds(rows: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit a logistic regression on rows with a non-null boolean label."""
    smoothed_odds = (F.count_if(F.col("label") == 1) + 1) / (
        F.count_if(F.col("label") == 0) + 1
    )
    return _fit(
        LogisticRegression(tol=1e-4), rows, features, label, F.log(smoothed_odds)
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    rows: DataFrame,
    features: Features,
    label: Column,
    fallback_agg: Column,
) -> LinearModel:
    """Fit `estimator` with an L2 penalty of 1 / n, where n is the number of labelled rows.

    If the labels don't vary, return an intercept-only model computed from `fallback_agg`.
    """
    feature_vector = array_to_vector(
        F.array(*[value.cast("double") for value in features.values()])
    )
    assembled = rows.select(
        label.cast("double").alias("label"), feature_vector.alias("features")
    )
    training_data = assembled.where("label IS NOT NULL")
    row_count, label_varies, fallback_intercept = training_data.agg(
        F.count("*"), F.min("label") < F.max("label"), fallback_agg
    ).first()
    if not label_varies:
        return LinearModel(fallback_intercept)
    model = estimator.setRegParam(1 / row_count).fit(training_data)
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
