"""Queries for RSI and external indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.operators import grid, rsi
from rulescreen.queries.tables import Tables
from rulescreen.session import new_scratch_dir

FIRST_UPDATE_DAY = date(2024, 6, 1)


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's RSI, limited to the periods used by the rule grid."""
    tables = Tables(spark, data_dir)
    return rsi.rsi_table(
        tables.closes(), grid.rsi_periods(tables.read("indicator_spec"))
    )
