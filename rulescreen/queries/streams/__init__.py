"""Queries that backfill a streaming job from a stored table and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from rulescreen.queries.tables import AS_OF, Tables
from rulescreen.session import new_scratch_dir
from rulescreen.streaming import prices, returns
from rulescreen.streaming.feed import FeedConfig, replay_as_feed

BACKFILL_BATCHES = 3


def stream_price_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bar table with each ticker's history from its latest valid payload."""
    feed, output_dir = _prepare_backfill(Tables(spark, data_dir), "price_payloads")
    return prices.stream_price_refresh(spark, feed, AS_OF.date(), output_dir)


def stream_latest_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest RSI for all periods after processing all bars, late-arriving rows and corrections."""
    return prices.stream_latest_rsi(
        spark, *_prepare_backfill(Tables(spark, data_dir), "price_bars")
    )


def stream_signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry and exit alerts for all listed rules, corrected for late-arriving bars."""
    tables = Tables(spark, data_dir)
    feed, output_dir = _prepare_backfill(tables, "price_bars")
    return prices.stream_signal_changes(
        spark, feed, tables.path("branch_list"), output_dir
    )


def stream_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rule metrics after processing all runs' daily returns, including duplicates and restatements."""
    return returns.stream_monthly_metrics(
        spark, *_prepare_backfill(Tables(spark, data_dir), "daily_returns")
    )


def stream_anchor_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 rules in each sliding lookback window."""
    return returns.stream_anchor_leaders(
        spark, *_prepare_backfill(Tables(spark, data_dir), "daily_returns")
    )


def _prepare_backfill(tables: Tables, table_name: str) -> tuple[FeedConfig, str]:
    scratch_dir = new_scratch_dir(tables.spark, "stream")
    return (
        replay_as_feed(
            tables.read(table_name), f"{scratch_dir}/landing", BACKFILL_BATCHES
        ),
        f"{scratch_dir}/output",
    )
