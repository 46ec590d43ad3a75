"""Lookback features for daily series: the price change and the indicator's rolling minimum and maximum.

A rule's lookback length is a column, but window frame bounds must be constant. Short streaks therefore use
a few lag columns, and long ones use a range frame over a synthetic ordering column.
"""

from pyspark.sql import DataFrame

from rulescreen.functions.numeric import price_change
from rulescreen.functions.sql import aliased_exprs

EXTREMES = ("lowest", "highest")
PREVIOUS_EXTREMES = ("previous_lowest", "previous_highest")
MAX_LAGGED_STREAK = 16

_SERIES_WINDOW = "OVER (PARTITION BY series_id ORDER BY trade_date)"
# With rows spaced _FRAME_WIDTH / days apart, a range frame of this width contains exactly `days` rows, for any
# `days` up to the square root of the width.
_FRAME_WIDTH = 1 << 40


def with_lookback(series_days: DataFrame, max_streak: int) -> DataFrame:
    """Add ``row_no``, the ``change`` in ``close_price`` from the previous row, and four rolling min/max columns.

    ``lowest`` and ``highest`` are the min and max of ``indicator_value`` over the last ``days`` rows, or null if any
    value is missing. The ``previous_`` columns hold the prior row's values, which determine today's position.
    """
    base_cols = aliased_exprs(
        row_no=f"row_number() {_SERIES_WINDOW}",
        change=price_change("close_price", f"lag(close_price) {_SERIES_WINDOW}"),
    )
    if max_streak > MAX_LAGGED_STREAK:
        return _with_range_frame_extremes(series_days.select("*", *base_cols))
    lags = {
        f"lag_{offset}": f"lag(indicator_value, {offset}) {_SERIES_WINDOW}"
        for offset in range(1, max_streak + 1)
    }
    return with_lagged_extremes(
        series_days.select("*", *base_cols, *aliased_exprs(**lags)), max_streak
    )


def with_lagged_extremes(df: DataFrame, max_streak: int) -> DataFrame:
    """Set the four rolling min/max columns for each row's ``days`` from the lag columns added by ``with_lookback``."""
    value_cols = [
        "indicator_value",
        *(f"lag_{offset}" for offset in range(1, max_streak + 1)),
    ]
    extremes = {}
    for names, window_cols in (
        (EXTREMES, value_cols[:-1]),
        (PREVIOUS_EXTREMES, value_cols[1:]),
    ):
        is_complete = " AND ".join(
            f"(days <= {offset} OR {column} IS NOT NULL)"
            for offset, column in enumerate(window_cols)
        )
        window_values = ", ".join(
            f"if(days > {offset}, {column}, NULL)"
            for offset, column in enumerate(window_cols)
        )
        for name, func in zip(names, ("least", "greatest")):
            extremes[name] = f"if({is_complete}, {func}({window_values}, NULL), NULL)"
    return df.drop(*extremes).select("*", *aliased_exprs(**extremes))


def _with_range_frame_extremes(df: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY series_id ORDER BY place"
    range_window = f"OVER ({window_spec} RANGE BETWEEN {_FRAME_WIDTH - 1} PRECEDING AND CURRENT ROW)"
    extremes = {
        name: f"if(count(indicator_value) {range_window} = days, {func}(indicator_value) {range_window}, NULL)"
        for name, func in zip(EXTREMES, ("min", "max"))
    }
    previous = {
        lagged: f"lag({name}) OVER ({window_spec})"
        for lagged, name in zip(PREVIOUS_EXTREMES, EXTREMES)
    }
    return (
        df.select(
            "*",
            *aliased_exprs(place=f"row_no * (({_FRAME_WIDTH} + days - 1) div days)"),
        )
        .select("*", *aliased_exprs(**extremes))
        .select("*", *aliased_exprs(**previous))
        .drop("place")
    )
