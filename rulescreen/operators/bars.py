"""Validation, deduplication, per-ticker time series and data quality checks for stored price bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.dates import parse_bar_date
from rulescreen.functions.numeric import round_for_comparison, is_finite, price_change
from rulescreen.functions.sql import (
    evaluate_once,
    aliased_exprs,
    collect_sorted_structs,
)
from rulescreen.operators.keyed import latest_per_key, lookup
from rulescreen.schemas import BAR_FIELDS
from rulescreen.session import repartition_by_keys

_TICKER_WINDOW = "OVER (PARTITION BY ticker ORDER BY trade_date)"
_IS_VALID_CLOSE = f"({is_finite('close_price')} AND close_price >= 0)"


def filter_lines_by_ticker(lines: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter bar lines to the given upper-case tickers to avoid parsing the rest."""
    return lookup(
        lines.withColumn("ticker", F.upper("ticker")), tickers, ["ticker"], "left_semi"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Upper-case the ticker, parse ``trade_date`` and add a rejection ``reason``, which is null for valid lines.

    Other columns are preserved, except ``is_ragged``, which flags lines read from files with the wrong field count.
    """
    parsed_columns = [
        *aliased_exprs(ticker="upper(ticker)"),
        evaluate_once(trade_date=parse_bar_date("date_text")),
    ]
    reason_expr = f"""CASE WHEN {"is_ragged" if "is_ragged" in lines.columns else "false"} THEN 'field_count'
        WHEN trade_date IS NULL THEN 'bad_date' WHEN NOT {_IS_VALID_CLOSE} THEN 'bad_close' END"""
    value_columns = [
        name for name in lines.columns if name not in ("line_no", "ticker")
    ]
    return (
        lines.select("line_no", *parsed_columns, *value_columns)
        .select("*", *aliased_exprs(reason=reason_expr))
        .drop("is_ragged")
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines with a valid date and a finite, non-negative close."""
    return validate_lines(lines).where("reason IS NULL").drop("date_text", "reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with their rejection reasons."""
    return validate_lines(lines).where("reason IS NOT NULL").drop("trade_date")


def clean_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate to one bar per ticker and date, keeping the last valid line."""
    return latest_per_key(
        filter_valid_lines(lines), ["ticker", "trade_date"], "line_no"
    ).drop("line_no")


def clean_closes(lines: DataFrame) -> DataFrame:
    """Return the closing prices from ``clean_bars``, the only prices that indicators and rules use."""
    return clean_bars(lines).select("ticker", "trade_date", "close_price")


def with_daily_change(bars: DataFrame) -> DataFrame:
    """Number each ticker's bars in date order and add the change from the previous close, regardless of date gaps."""
    return bars.select(
        "ticker",
        "trade_date",
        *aliased_exprs(bar_no=f"row_number() {_TICKER_WINDOW}"),
        *BAR_FIELDS,
        *aliased_exprs(
            pct_change=price_change("close_price", f"lag(close_price) {_TICKER_WINDOW}")
        ),
    )


def collect_histories(bars: DataFrame) -> DataFrame:
    """Return one row per ticker, with its cleaned bars collected into the date-ordered array ``bars``."""
    value_columns = [
        name for name in bars.columns if name not in ("ticker", "trade_date")
    ]
    return (
        repartition_by_keys(bars, "ticker")
        .groupBy("ticker")
        .agg(*aliased_exprs(bars=collect_sorted_structs("trade_date", *value_columns)))
    )


def build_quality_report(lines: DataFrame) -> DataFrame:
    """Report each ticker's counts of invalid lines, duplicates, bars and price anomalies, and its longest date gap."""
    valid_filter = "FILTER (WHERE reason IS NULL)"
    high_below_low = f"{is_finite('high_price')} AND {is_finite('low_price')} AND high_price < low_price"
    daily_stats = (
        validate_lines(lines)
        .groupBy(
            "ticker", *aliased_exprs(bar_date="if(reason IS NULL, trade_date, NULL)")
        )
        .agg(
            *aliased_exprs(
                lines="count(*)",
                bad_dates="count_if(reason IN ('bad_date', 'field_count'))",
                bad_closes="count_if(reason = 'bad_close')",
                is_zero=f"max_by(close_price = 0, line_no) {valid_filter}",
                is_inverted=f"max_by({high_below_low}, line_no) {valid_filter}",
            )
        )
    )
    gap_days = aliased_exprs(
        gap_days="datediff(bar_date, lag(bar_date) OVER (PARTITION BY ticker ORDER BY bar_date))"
    )
    return (
        daily_stats.select("*", *gap_days)
        .groupBy("ticker")
        .agg(
            *aliased_exprs(
                line_count="sum(lines)",
                bad_dates="sum(bad_dates)",
                bad_closes="sum(bad_closes)",
                repeats="sum(if(bar_date IS NULL, 0, lines - 1))",
                bars="count(bar_date)",
                zero_closes="count_if(is_zero)",
                high_below_low="count_if(is_inverted)",
                longest_gap_days="max(gap_days)",
            )
        )
    )


def detect_price_spikes(
    closes: DataFrame, min_jump: float = 0.5, reversion_tolerance: float = 0.1
) -> DataFrame:
    """Return closes that move by at least ``min_jump`` and revert to within ``reversion_tolerance`` on the next bar.

    Both thresholds are fractions of the previous close, which must be positive. These spikes are almost always bad
    ticks, and a rule that happens to trade one tops every ranking.
    """
    adjacent_closes = aliased_exprs(
        previous_close=f"lag(close_price) {_TICKER_WINDOW}",
        next_close=f"lead(close_price) {_TICKER_WINDOW}",
    )
    jump_expr = round_for_comparison("abs(try_divide(close_price, previous_close) - 1)")
    residual_expr = round_for_comparison(
        "abs(try_divide(next_close, previous_close) - 1)"
    )
    spikes = closes.select("*", *adjacent_closes).where(
        (F.expr(jump_expr) >= min_jump) & (F.expr(residual_expr) <= reversion_tolerance)
    )
    return spikes.select(
        "*", *aliased_exprs(direction="if(close_price > previous_close, 'up', 'down')")
    )
