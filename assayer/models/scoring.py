"""Binary classification with logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distributed floating-point sums vary slightly between runs; rounding the coefficients keeps scores reproducible.
_WEIGHT_DIGITS = 4
_MAX_ITERATIONS = 30


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    reg_param: float = 0.01,
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over ``features``.

    Falls back to the Laplace-smoothed base rate unless the training data contains both classes.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    feature_values = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    assembled_df = train_df.select(
        array_to_vector(F.array(*feature_values)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=reg_param, maxIter=_MAX_ITERATIONS, tol=1e-4
    ).fit(assembled_df)
    terms = (
        value * round(float(weight), _WEIGHT_DIGITS)
        for value, weight in zip(feature_values, model.coefficients)
    )
    log_odds = sum(terms, F.lit(round(model.intercept, _WEIGHT_DIGITS)))
    return 1 / (1 + F.exp(-log_odds))
