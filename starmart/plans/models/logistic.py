"""Logistic regression that stores the model as a dict of weights and scores with a column expression."""

from collections.abc import Mapping
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from starmart.functions.columns import alias_columns
from starmart.sources.scratch import materialize

INTERCEPT = "intercept"
# Light regularisation keeps the weights finite when a feature separates the classes perfectly.
L2_PENALTY = 1e-3
# Partial sums are merged in nondeterministic order; rounding the weights keeps the scores reproducible.
WEIGHT_DIGITS = 5


def fit_logistic(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> dict[str, float]:
    """Fit the feature weights and intercept. Fall back to a smoothed base rate if either class is missing."""
    training = examples.select(
        *alias_columns(features), label.cast("double").alias("label")
    )
    # Collapse duplicate examples into one row, weighted by their count.
    training = materialize(training.groupBy(*training.columns).count())
    totals = training.agg(F.sum("count"), F.sum(col("label") * col("count"))).first()
    count, positives = (total or 0 for total in totals)
    if positives in (0, count):
        return {
            INTERCEPT: log((positives + 1) / (count - positives + 1)),
            **dict.fromkeys(features, 0.0),
        }
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=L2_PENALTY
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            training
        )
    )
    weights = {INTERCEPT: model.intercept, **dict(zip(features, model.coefficients))}
    return {
        name: round(float(weight), WEIGHT_DIGITS) for name, weight in weights.items()
    }


def predict_probability(
    weights: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    log_odds = sum(
        (weights[name] * feature for name, feature in features.items()),
        lit(weights[INTERCEPT]),
    )
    return 1 / (1 + exp(-log_odds))
