"""Normalize the manually maintained ticker lists and reconcile them with the stored bars."""

from pyspark.sql import DataFrame

from rulescreen.functions.sql import aliased_exprs
from rulescreen.functions.text import strip
from rulescreen.operators.bars import validate_lines


def list_entries(lines: DataFrame) -> DataFrame:
    """Return a ticker list's distinct non-blank entries, preserving case, with their first ``line_no``."""
    entries = lines.select("line_no", *aliased_exprs(ticker=strip("ticker"))).where(
        "ticker <> ''"
    )
    return entries.groupBy("ticker").agg(*aliased_exprs(line_no="min(line_no)"))


def listed_tickers(lines: DataFrame) -> DataFrame:
    """Return a list's distinct tickers, uppercased to match the bar data."""
    return (
        lines.select(*aliased_exprs(ticker=f"upper({strip('ticker')})"))
        .where("ticker <> ''")
        .distinct()
    )


def symbol_universe(signal_lines: DataFrame, traded_lines: DataFrame) -> DataFrame:
    """Return the distinct symbols from both lists, lowercased to match the refresh ledger."""
    symbols = signal_lines.unionByName(traded_lines).select(
        *aliased_exprs(symbol=f"lower({strip('ticker')})")
    )
    return symbols.where("symbol <> ''").distinct()


def stored_tickers(bar_lines: DataFrame) -> DataFrame:
    """Return the distinct uppercased tickers with at least one stored line, valid or invalid."""
    return bar_lines.select(*aliased_exprs(ticker="upper(ticker)")).distinct()


def ticker_availability(
    signal_lines: DataFrame, traded_lines: DataFrame, bar_lines: DataFrame
) -> DataFrame:
    """Report list membership, file presence, and the count and date range of valid bars per listed or stored ticker."""
    stored_days = validate_lines(bar_lines).select(
        "ticker",
        *aliased_exprs(
            origin="'file'", trade_date="if(reason IS NULL, trade_date, NULL)"
        ),
    )
    ticker_sources = stored_days.distinct()
    for origin, lines in (("signal", signal_lines), ("traded", traded_lines)):
        listed = listed_tickers(lines).select(
            "ticker", *aliased_exprs(origin=f"'{origin}'")
        )
        ticker_sources = ticker_sources.unionByName(listed, allowMissingColumns=True)
    return ticker_sources.groupBy("ticker").agg(
        *aliased_exprs(
            is_signal="bool_or(origin = 'signal')",
            is_traded="bool_or(origin = 'traded')",
            has_file="bool_or(origin = 'file')",
            bars="count(trade_date)",
            first_date="min(trade_date)",
            last_date="max(trade_date)",
        )
    )
