"""Predict a rule's next-quarter performance from its trailing year, with models trained across all rules."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulescreen.functions.dates import to_month_index
from rulescreen.functions.numeric import round_for_comparison, linear_score
from rulescreen.functions.sql import typed_literal, create_literal_df, aliased_exprs
from rulescreen.models import ridge
from rulescreen.models.logistic import fit_and_score
from rulescreen.models.saving import write_quality_metrics, save_model_and_score
from rulescreen.session import materialize, repartition_by_keys

PAST_MONTHS, FORWARD_MONTHS = 12, 3
FIRST_SCORED_MONTH = "2016-01"
BIG_LOSS_THRESHOLD = 0.95

# Shift gross returns to around 0 so that their moments keep precision. This only changes the intercept.
_REGRESSION_FEATURES = (
    "last_gross - 1",
    "year_gross - 1",
    "volatility",
    "days_in_market",
)
# Candidate feature sets for the loss classifier, simplest first. The offset avoids ln(0) for a year with no trades.
_LOG_VOLATILITY = "ln(volatility + 0.001)"
RISK_FEATURE_SETS = (
    (_LOG_VOLATILITY,),
    (_LOG_VOLATILITY, "days_in_market"),
    (_LOG_VOLATILITY, "days_in_market", "last_gross - 1", "year_gross - 1"),
)
VALIDATION_MONTHS = 36


def build_examples(monthly_df: DataFrame) -> DataFrame:
    """Build trailing-year features and a next-quarter label for each branch and month with no gaps in either window."""
    branch_window = Window.partitionBy("branch").orderBy("month_no")
    past_window = branch_window.rangeBetween(-PAST_MONTHS, -1)
    forward_window = branch_window.rangeBetween(0, FORWARD_MONTHS - 1)
    return (
        repartition_by_keys(monthly_df, "branch")
        .select("*", *aliased_exprs(month_no=to_month_index("month_year")))
        .select(
            "branch",
            "month_year",
            F.lag("gross_return").over(branch_window).alias("last_gross"),
            F.product("gross_return").over(past_window).alias("year_gross"),
            F.stddev_pop("gross_return").over(past_window).alias("volatility"),
            F.avg("days_in_market").over(past_window).alias("days_in_market"),
            F.product("gross_return").over(forward_window).alias("forward_gross"),
            (F.count("*").over(past_window) + F.count("*").over(forward_window)).alias(
                "cells"
            ),
        )
        .where(f"cells = {PAST_MONTHS + FORWARD_MONTHS}")
        .drop("cells")
    )


def forward_return_regression(
    monthly_df: DataFrame,
    output: str,
    scoring_start: str = FIRST_SCORED_MONTH,
    penalty: float = 0.0001,
) -> DataFrame:
    """Predict the next quarter's gross return with ridge regression. Predictions are null without training data."""
    train_df, test_df = _train_test_split_by_time(monthly_df, scoring_start)
    moments = np.array(
        train_df.agg(ridge.moments(_REGRESSION_FEATURES, "forward_gross"))
        .first()
        .moments
    )
    count, label_sum = moments[0, 0], moments[0, -1]
    coefficients, label_mean = (
        (ridge.fit(moments, penalty).tolist(), label_sum / count)
        if count
        else (None, None)
    )
    scored_df = save_model_and_score(
        test_df, _REGRESSION_FEATURES, coefficients, label_mean, output
    )
    error_exprs = aliased_exprs(
        squared_error="avg(pow(forward_gross - score, 2))",
        training_mean_squared_error="avg(pow(forward_gross - training_mean, 2))",
    )
    write_quality_metrics(scored_df.agg(*error_exprs), output)
    return scored_df.select(
        "branch", "month_year", "forward_gross", *aliased_exprs(predicted_gross="score")
    )


def forward_loss_classifier(
    monthly_df: DataFrame,
    output: str,
    scoring_start: str = FIRST_SCORED_MONTH,
    penalty: float = 0.0001,
    feature_sets: Sequence[Sequence[str]] = RISK_FEATURE_SETS,
) -> DataFrame:
    """Estimate the probability of losing more than 5 percent in the next quarter with logistic regression.

    The model uses one of ``feature_sets``, which contain SQL expressions over the output of ``build_examples``.
    Feature selection and fitting use only training data. Coefficients are rounded to four decimal places so that
    reruns are reproducible regardless of summation order.
    """
    label = aliased_exprs(
        big_loss=f"int({round_for_comparison('forward_gross')} < {BIG_LOSS_THRESHOLD}D)"
    )
    train_df, test_df = (
        df.select("*", *label)
        for df in _train_test_split_by_time(monthly_df, scoring_start)
    )
    features = _select_features(train_df, feature_sets, penalty)
    scored_df = fit_and_score(
        train_df, test_df, features, "big_loss", penalty, output, decimals=4
    )
    metrics = {
        "area_under_roc": _roc_auc_or_none(scored_df.where("probability IS NOT NULL"))
    }
    write_quality_metrics(
        create_literal_df(monthly_df.sparkSession, [metrics], "area_under_roc double"),
        output,
    )
    return scored_df.select(
        "branch",
        "month_year",
        "big_loss",
        *aliased_exprs(loss_probability="probability"),
    )


def _select_features(
    train_df: DataFrame, feature_sets: Sequence[Sequence[str]], penalty: float
) -> Sequence[str]:
    """Select a feature set by ROC AUC on the last training months, using a linear discriminant fitted on earlier ones.

    A later set must beat the current best by more than the sampling noise, estimated with overlapping quarters
    counted once.
    """
    fit_df = train_df.where(f"months_left >= {VALIDATION_MONTHS + FORWARD_MONTHS}")
    validation_df = train_df.where(f"months_left <= {VALIDATION_MONTHS}")
    minority_count = min(
        validation_df.selectExpr(
            "count_if(big_loss = 0)", "count_if(big_loss = 1)"
        ).first()
    )
    if not minority_count or fit_df.isEmpty():
        return feature_sets[0]
    best_features = feature_sets[0]
    auc_threshold = -math.inf
    for features in feature_sets:
        moments = np.array(
            fit_df.agg(ridge.moments(features, "big_loss")).first().moments
        )
        score_expr = linear_score(
            typed_literal(ridge.fit(moments, penalty).tolist(), "array<double>"),
            features,
        )
        if (
            auc := _exact_roc_auc(
                validation_df.select("big_loss", *aliased_exprs(probability=score_expr))
            )
        ) > auc_threshold:
            best_features = features
            auc_threshold = auc + math.sqrt(FORWARD_MONTHS / minority_count)
    return best_features


def _roc_auc_or_none(scored_df: DataFrame) -> float | None:
    return (
        _exact_roc_auc(scored_df)
        if scored_df.select("big_loss").distinct().count() == 2
        else None
    )


def _exact_roc_auc(scored_df: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="big_loss", numBins=0
    )
    return evaluator.evaluate(scored_df)


def _train_test_split_by_time(
    monthly_df: DataFrame, scoring_start: str
) -> tuple[DataFrame, DataFrame]:
    """Return training examples whose quarter ends before ``scoring_start`` (``yyyy-MM``) and test examples from then on."""
    examples = materialize(build_examples(monthly_df)).withColumn(
        "first_scored", F.lit(scoring_start)
    )
    examples = examples.select(
        "*",
        *aliased_exprs(
            months_left=f"{to_month_index('first_scored')} - {to_month_index('month_year')}"
        ),
    )
    return examples.where(f"months_left >= {FORWARD_MONTHS}"), examples.where(
        "months_left <= 0"
    )
