"""Save small sets of model parameters and quality metrics as JSON."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.numeric import linear_score
from rulescreen.functions.sql import typed_literal, create_literal_df, aliased_exprs

log = logging.getLogger(__name__)

_LINEAR_MODEL_SCHEMA = (
    "features array<string>, coefficients array<double>, training_mean double"
)


def save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read it back, so that callers use exactly the saved values."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def save_model_and_score(
    df: DataFrame,
    features: Sequence[str],
    coefficients: list[float] | None,
    training_mean: float | None,
    output: str,
) -> DataFrame:
    """Save a linear model to ``output/model``, and add its ``score`` and the label's ``training_mean`` to ``df``.

    ``features`` are SQL expressions. The first coefficient is the intercept. Scores are null if ``coefficients`` is None.
    """
    model_params = {
        "features": list(features),
        "coefficients": coefficients,
        "training_mean": training_mean,
    }
    model = save_and_reload(
        create_literal_df(df.sparkSession, [model_params], _LINEAR_MODEL_SCHEMA),
        f"{output}/model",
    ).first()
    score_expr = linear_score(
        typed_literal(model.coefficients, "array<double>"), model.features
    )
    return df.select(
        "*",
        *aliased_exprs(score=score_expr),
        F.lit(model.training_mean).cast("double").alias("training_mean"),
    )


def write_quality_metrics(metrics: DataFrame, output: str) -> None:
    """Write a single-row DataFrame of quality metrics to ``output/quality`` and log it."""
    log.info(
        "Model quality: %s",
        save_and_reload(metrics, f"{output}/quality").first().asDict(),
    )
