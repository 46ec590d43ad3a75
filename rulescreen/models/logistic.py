"""Fit, save and apply a logistic regression model."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.models.saving import save_model_and_score


def fit_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    output: str,
    decimals: int = 12,
) -> DataFrame:
    """Fit a model, save it to ``output/model``, and add ``probability`` and a constant ``training_mean`` to ``test_df``.

    The model minimizes mean log loss plus ``penalty`` times the squared weights, on unscaled features. Coefficients
    are rounded to ``decimals`` places. The probability is null unless the training data contains both classes.
    """
    feature_vector = array_to_vector(F.expr(f"array({', '.join(features)})"))
    examples = train_df.select(
        feature_vector.alias("features"), F.col(label).cast("double").alias("label")
    )
    positive_rate = examples.agg(F.avg("label")).first()[0]
    coefficients = None
    if positive_rate not in (None, 0, 1):
        model = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=200
        ).fit(examples)
        coefficients = [
            round(float(value), decimals)
            for value in (model.intercept, *model.coefficients)
        ]
    scored_df = save_model_and_score(
        test_df, features, coefficients, positive_rate, output
    )
    return scored_df.select("*", *aliased_exprs(probability="1 / (1 + exp(-score))"))
