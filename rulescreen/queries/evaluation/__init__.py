"""Queries that evaluate rules against price data."""

from pyspark.sql import DataFrame, SparkSession

from rulescreen.operators import rule_studies, store_audits
from rulescreen.operators.evaluation import RuleSet, evaluate_rsi
from rulescreen.plans import grid, stores
from rulescreen.queries.tables import Tables
from rulescreen.session import materialize, meanwhile, new_scratch_dir
from rulescreen.sources.daily_store import DailyStore


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal frequency and next-day return for each period, direction and threshold in the RSI grid."""
    tables = Tables(spark, data_dir)
    rsi_series = (
        grid.read_grid(spark, tables.grid_paths(), tables.read("price_bars"))
        .rsi_only()
        .series()
    )
    with meanwhile(spark, RuleSet.of_grid, rsi_series) as rule_set_future:
        closes = materialize(tables.closes())
    return rule_studies.threshold_sensitivity(
        evaluate_rsi(rule_set_future.result(), closes)
    )


def _get_input_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    tables = Tables(spark, data_dir)
    return tables.path("branch_list"), tables.path("price_bars")


def _make_output_paths(spark: SparkSession) -> tuple[str, str]:
    output_dir = new_scratch_dir(spark, "evaluation")
    return f"{output_dir}/store", output_dir
