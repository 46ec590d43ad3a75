"""Queries over the stored monthly metrics."""

from pyspark.sql import DataFrame, SparkSession

from rulescreen.operators import monthly
from rulescreen.plans import stores
from rulescreen.queries.tables import Tables
from rulescreen.session import new_scratch_dir


def scan_monthly_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all monthly shards into a long-format table with one valid record per rule and month."""
    return Tables(spark, data_dir).cells()


def clean_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for every rule and month, filling missing or non-finite metrics with inactive-month defaults."""
    return monthly.fill_missing_cells(Tables(spark, data_dir).read("monthly_shards"))


def pivot_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly gross returns into month-by-rule shards of 500 rules, and write wide-format files for notebooks."""
    shards_path = Tables(spark, data_dir).path("monthly_shards")
    return stores.export_wide_shards(spark, shards_path, new_scratch_dir(spark, "wide"))


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate linear CAGR, days in market, Calmar ratio and total return by rule and year."""
    return monthly.yearly_rollup(Tables(spark, data_dir).cells())


def trailing_year_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's trailing twelve-month return and its rank among all rules for each month."""
    return monthly.trailing_ranks(Tables(spark, data_dir).cells())
