"""Logistic regression on low-cardinality features.

Examples are aggregated into one weighted row per combination of features and label. Fitting on
those rows is equivalent to fitting on all examples, but the cost per iteration does not grow with
the data, and the result does not depend on how the examples were partitioned.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, exp, lit

from obole.session import materialize

REGULARISATION_STRENGTH = 1e-3
MAX_ITERATIONS = 50
TOLERANCE = 1e-5


def fit(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression model that predicts the boolean ``label``."""
    weighted_df = examples.groupBy(
        array(*[feature.cast("double") for feature in features]).alias("values"),
        label.cast("double").alias("label"),
    ).agg(count("*").alias("weight"))
    # Add one all-zero example per class so the fit is defined for empty or single-class data.
    dummy_df = examples.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * len(features)), col("id").cast("double"), lit(1)
    )
    train_df = (
        weighted_df.union(dummy_df)
        .repartition(
            1
        )  # Row count is bounded by feature cardinality, regardless of input size.
        .sortWithinPartitions("values", "label", "weight")
        .select(array_to_vector("values").alias("features"), "label", "weight")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=REGULARISATION_STRENGTH,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return estimator.fit(materialize(train_df))


def probability(model: LogisticRegressionModel, features: Sequence[Column]) -> Column:
    """Return the predicted probability as a column expression, without building feature vectors."""
    weights = map(float, model.coefficients)
    terms = [
        weight * feature.cast("double") for weight, feature in zip(weights, features)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
