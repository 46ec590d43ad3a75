"""Align the trading calendars of signal and traded tickers."""

from pyspark.sql import DataFrame

from rulescreen.functions.dates import truncate_to_month
from rulescreen.functions.numeric import price_change
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators.keyed import salted_join

PAIR_KEYS = ("indicator_ticker", "trading_ticker")


def trading_months(bars: DataFrame) -> DataFrame:
    """Return one row per ticker and month, with a ``day_mask`` bitmask of the days that have a bar."""
    return bars.groupBy(
        "ticker", *aliased_exprs(month_start=truncate_to_month("trade_date"))
    ).agg(*aliased_exprs(day_mask="bit_or(shiftleft(1, day(trade_date) - 1))"))


def common_months(pairs: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return the months in which each distinct ticker pair shares a trading day, given the ``trading_months`` output."""
    signal_df = calendars.toDF("indicator_ticker", "month_start", "signal_mask")
    traded_df = calendars.toDF("trading_ticker", "month_start", "traded_mask")
    joined_df = _join_pairs(pairs, signal_df).join(
        traded_df, ["month_start", "trading_ticker"]
    )
    return joined_df.where("signal_mask & traded_mask <> 0").select(
        *PAIR_KEYS, "month_start"
    )


def align_closes(pairs: DataFrame, closes: DataFrame) -> DataFrame:
    """Join each distinct pair's closes on common dates and add the traded ticker's price change between those dates."""
    signal_df = closes.select(
        *aliased_exprs(indicator_ticker="ticker", signal_close="close_price"),
        "trade_date",
    )
    traded_df = closes.select(
        *aliased_exprs(trading_ticker="ticker", traded_close="close_price"),
        "trade_date",
    )
    pair_window = f"OVER (PARTITION BY {', '.join(PAIR_KEYS)} ORDER BY trade_date)"
    change_exprs = aliased_exprs(
        gap_days=f"datediff(trade_date, lag(trade_date) {pair_window})",
        traded_change=price_change("traded_close", f"lag(traded_close) {pair_window}"),
    )
    aligned_df = _join_pairs(pairs, signal_df).join(
        traded_df, ["trade_date", "trading_ticker"]
    )
    return aligned_df.select(
        *PAIR_KEYS, "trade_date", "signal_close", "traded_close", *change_exprs
    )


def _join_pairs(pairs: DataFrame, signal_df: DataFrame) -> DataFrame:
    """Replicate each signal ticker's rows for every traded ticker it is paired with, using a salted join."""
    return salted_join(
        pairs.select(*PAIR_KEYS), signal_df, ["indicator_ticker"], "trading_ticker"
    )
