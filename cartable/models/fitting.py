"""Linear models trained with MLlib and returned as native column expressions for cheap scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, lit, when

# Just enough regularisation to keep the solution unique when features are collinear.
L2_PENALTY = 1e-4

Features = Sequence[Column]


def clip(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clip `value` to [`low`, `high`] so that a misreported count cannot dominate a fit. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def fit_linear(
    train_df: DataFrame,
    features: Features,
    target: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a least-squares model of `target` and return its prediction as a column.

    Null features are treated as 0. The prediction is 0 if there are no training rows.
    """
    examples_df = _build_training_examples(train_df, features, target, weight)
    if examples_df.isEmpty():
        return lit(0.0)
    # This estimator makes a single pass over the data. `LinearRegression` would make another for its summary.
    return _linear_predictor(
        GeneralizedLinearRegression(regParam=L2_PENALTY, weightCol="weight").fit(
            examples_df
        ),
        features,
    )


def fit_logistic(train_df: DataFrame, features: Features, label: Column) -> Column:
    """Fit a logistic regression of `label` and return its predicted probability as a column.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    examples_df = _build_training_examples(train_df, features, label)
    n_rows, n_positives = examples_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if n_positives in (0, n_rows):
        return lit((n_positives + 1) / (n_rows + 2))
    model = LogisticRegression(regParam=L2_PENALTY, maxIter=50, tol=1e-4).fit(
        examples_df
    )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _prepare_features(features: Features) -> list[Column]:
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


def _build_training_examples(
    df: DataFrame, features: Features, label: Column, weight: Column | None = None
) -> DataFrame:
    return df.filter(label.isNotNull()).select(
        array_to_vector(array(*_prepare_features(features))).alias("features"),
        label.cast("double").alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    )


def _linear_predictor(
    model: GeneralizedLinearRegressionModel | LogisticRegressionModel,
    features: Features,
) -> Column:
    terms = (
        feature * coef
        for feature, coef in zip(
            _prepare_features(features), model.coefficients.toArray().tolist()
        )
    )
    return sum(terms, lit(model.intercept))
