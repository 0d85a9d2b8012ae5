"""Fit linear models with MLlib and return them as column expressions for scoring.

Both fit functions take materialized examples with the columns from ``training_columns``. The
returned expressions read the ``features`` column, so scoring is plain arithmetic inside the query.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from panelmend.session import materialize

# Minimal L2 regularization to keep coefficients finite under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4

# Further digits are floating-point noise from the nondeterministic summation order across tasks.
_COEFFICIENT_DIGITS = 7


def training_columns(features: Sequence[Column], label: Column) -> list[Column]:
    """Build the ``features`` array and ``label`` columns of a training example."""
    return [
        array(*[feature.cast("double") for feature in features]).alias("features"),
        label.cast("double").alias("label"),
    ]


def fit_linear(examples: DataFrame, weight: Column) -> Column:
    """Fit weighted least squares and return the prediction, or 0 if there are no examples."""
    min_label, max_label = examples.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    regression = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    model = regression.fit(_vectorize_features(examples).withColumn("weight", weight))
    return _linear_predictor(model.coefficients, model.intercept)


def fit_logistic(examples: DataFrame) -> Column:
    """Fit a logistic regression on low-cardinality features and return the probability of label 1.

    Examples are pre-aggregated into counts per distinct features and label. The optimizer iterates
    over that small weighted table, so the input is scanned once regardless of the iteration count.
    """
    counts = materialize(
        examples.groupBy("features", "label").count().sort("features", "label")
    )
    label_counts = dict(counts.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, weightCol="count").fit(
        _vectorize_features(counts)
    )
    return 1 / (1 + exp(-_linear_predictor(model.coefficients, model.intercept)))


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("features")))


def _linear_predictor(coefficients: Sequence[float], intercept: float) -> Column:
    terms = [
        f"features[{i}] * {coef:.{_COEFFICIENT_DIGITS}f}D"
        for i, coef in enumerate(coefficients)
    ]
    return expr(" + ".join([*terms, f"{intercept:.{_COEFFICIENT_DIGITS}f}D"]))
