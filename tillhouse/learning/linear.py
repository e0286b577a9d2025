"""Fit generalised linear models and return their predictions as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums across partitions vary slightly between runs, but are stable at this precision.
STABLE_DECIMALS = 6


def fit_logistic_regression(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return an expression for the probability that `label` is true."""
    return _fit_glm(df, label, features, "binomial")


def fit_poisson_regression(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a Poisson regression and return an expression for the mean of a non-negative `label`."""
    return _fit_glm(df, label, features, "poisson")


def _fit_glm(
    df: DataFrame, label: Column, features: Sequence[Column], family: str
) -> Column:
    """Fit a GLM of the given `family` and return its prediction expression.

    Features should be boolean or roughly unit scale, such as logarithms. Nulls are treated as 0.
    """
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    train_df = df.select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*feature_cols)).alias("features"),
    ).persist()
    try:
        n_rows, min_label, max_label = train_df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return F.lit(max_label or 0.0)
        # L2 regularisation with the weight of about one example keeps the coefficients of rare or
        # collinear features from diverging.
        estimator = GeneralizedLinearRegression(family=family, regParam=1 / n_rows)
        model = estimator.fit(train_df)
    finally:
        train_df.unpersist()

    terms = (
        col * round(coef, STABLE_DECIMALS)
        for col, coef in zip(feature_cols, model.coefficients)
    )
    linear_predictor = sum(terms, F.lit(round(model.intercept, STABLE_DECIMALS)))
    return (
        F.exp(linear_predictor)
        if family == "poisson"
        else 1 / (1 + F.exp(-linear_predictor))
    )
