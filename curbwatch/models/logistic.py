"""Logistic regression that returns the fitted model as a column expression."""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, exp, lit, sin

from curbwatch.workspace import materialize


def fit_probability(
    training: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    penalty: float = 1.0,
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true as a column.

    Features must be finite and non-null. Identical examples are aggregated into one weighted row.
    ``penalty`` is an L2 penalty whose effect decreases with the row count. Unless both classes are
    present, the result is the smoothed base rate.
    """
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    examples = materialize(
        training.groupBy(*feature_cols, label.cast("double").alias("label")).count(),
        "examples",
    )
    class_counts = dict(examples.groupBy("label").agg(F.sum("count")).collect())
    row_count = sum(class_counts.values())
    if len(class_counts) < 2:
        return lit((class_counts.get(1.0, 0) + 0.5) / (row_count + 1))

    regression = LogisticRegression(
        weightCol="count", regParam=penalty / row_count, tol=1e-3
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = regression.fit(assembler.transform(examples))
    terms = zip(model.coefficients.toArray().tolist(), features.values())
    logit = model.intercept + sum(
        weight * feature.cast("double") for weight, feature in terms
    )
    return 1 / (1 + exp(-logit))


def cyclical_hour_features(hour_of_day: Column) -> dict[str, Column]:
    """Encode the hour of day as sine and cosine features, so that 23:00 is adjacent to 00:00."""
    angle = hour_of_day * (2 * math.pi / 24)
    return {"hour_sine": sin(angle), "hour_cosine": cos(angle)}
