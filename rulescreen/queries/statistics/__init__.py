"""Queries that resample returns or fit a model."""

from pyspark.sql import DataFrame, SparkSession

from rulescreen.models import (
    components,
    direction,
    learned_walk,
    next_quarter,
    resampling,
    styles,
)
from rulescreen.plans.walk_forward import read_rule_months
from rulescreen.queries.tables import Tables
from rulescreen.session import new_scratch_dir
from rulescreen.settings import GEOMETRIC_WALK


def bootstrap_mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90 percent bootstrap confidence interval for each rule's mean monthly return in the lookback window."""
    return resampling.bootstrap_intervals(Tables(spark, data_dir).split_metrics())


def data_snooping_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each rule's lookback return exceeds the maximum that chance would produce across all rules."""
    return resampling.data_snooping_test(Tables(spark, data_dir).split_metrics())


def forward_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rule's next-quarter return from its trailing year, for 2016 onward."""
    return next_quarter.forward_return_regression(
        Tables(spark, data_dir).cells(), new_scratch_dir(spark, "regression")
    )


def forward_loss_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rule's probability of losing more than 5 percent in the next quarter, for 2016 onward."""
    return next_quarter.forward_loss_classifier(
        Tables(spark, data_dir).cells(), new_scratch_dir(spark, "classifier")
    )


def next_day_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close from three RSI periods, for each bar from 2019 onward."""
    return direction.predict_next_day_direction(
        Tables(spark, data_dir).closes(), new_scratch_dir(spark, "direction")
    )


def branch_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all rules into eight styles by return, volatility and time in the market."""
    return styles.cluster_by_style(
        Tables(spark, data_dir).cells(), new_scratch_dir(spark, "styles")
    )


def return_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's scores on the first three principal components of all rules' monthly lookback returns."""
    return components.compute_return_components(
        Tables(spark, data_dir).split_metrics(), new_scratch_dir(spark, "components")
    )


def learned_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forward returns of a retuned ranking model's selections and the RoMaD winners at each anchor."""
    rule_months = read_rule_months(
        spark, Tables(spark, data_dir).path("daily_returns"), GEOMETRIC_WALK
    )
    return learned_walk.learned_walk_forward(
        rule_months, new_scratch_dir(spark, "learned-walk")
    )
