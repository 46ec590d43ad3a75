"""Summary metrics for each rule over its full history."""

from pyspark.sql import DataFrame

from rulescreen.functions.compounding import resolve_required_fields, tally
from rulescreen.functions.dates import truncate_to_month
from rulescreen.functions.metrics import IN_MARKET_PROFILE, PROFILES
from rulescreen.functions.numeric import (
    array_product,
    round_for_comparison,
    null_if_nan,
)
from rulescreen.functions.sql import (
    evaluate_once,
    aliased_exprs,
    collect_sorted_structs,
    struct_of,
)
from rulescreen.session import repartition_by_keys

_RETURNS = PROFILES["geometric"]
_IS_WIN_EXPR = (
    f"if(t.is_held AND {round_for_comparison(null_if_nan('{gross}'))} > 1, 1, 0)"
)


def fact_sheets(compacted: DataFrame) -> DataFrame:
    """Summarize each branch's date range, gaps, return, drawdown, time in the market, trades and worst month.

    Returns and drawdown are percentages. A trade is a run of consecutive signals, open or closed, and counts as a win
    if its gross return exceeds 1. A month with no rows is missing; one with only null factors has a gross return of 1.
    """
    by_month = repartition_by_keys(compacted, "branch").groupBy(
        "branch", *aliased_exprs(month_start=truncate_to_month("trade_date"))
    )
    months = by_month.agg(
        *aliased_exprs(
            days=collect_sorted_structs("trade_date", "condition_met", "factor")
        )
    )
    histories = months.groupBy("branch").agg(
        *aliased_exprs(
            history=f"flatten({collect_sorted_structs('month_start', 'days')}.days)",
            missing_months="int(months_between(max(month_start), min(month_start)) + 1 - count(*))",
            worst_month_gross=f"min({array_product('days.factor')})",
        )
    )
    stats_expr = tally(
        "history.factor",
        resolve_required_fields([*_RETURNS.fields, *IN_MARKET_PROFILE.fields]),
    )
    metrics = _RETURNS.metrics("run") | IN_MARKET_PROFILE.metrics("run")
    return histories.select(
        "*", evaluate_once(run=stats_expr, traded=_trade_counts_expr("history"))
    ).select(
        "branch",
        *aliased_exprs(days="bigint(size(history))"),
        *aliased_exprs(
            first_date="array_min(history.trade_date)",
            last_date="array_max(history.trade_date)",
        ),
        "missing_months",
        *aliased_exprs(
            **{name: expr for name, expr in metrics.items() if name != "romad"}
        ),
        "traded.*",
        "worst_month_gross",
    )


def _trade_counts_expr(days_col: str) -> str:
    """Build SQL counting ``trades`` and ``winning_trades`` in a date-ordered array. A signal earns the next day's factor."""
    compounded_return = "t.gross * coalesce(day.factor, 1D)"
    initial_state = {"is_held": "false", "gross": "1D", "trades": "0L", "wins": "0L"}
    next_state = {
        "is_held": "day.condition_met = 1",
        "gross": f"if(t.is_held, {compounded_return}, 1D)",
        "trades": "t.trades + if(t.is_held, 0, day.condition_met)",
        "wins": f"t.wins + if(day.condition_met = 1, 0, {_IS_WIN_EXPR.format(gross=compounded_return)})",
    }
    result = {
        "trades": "t.trades",
        "winning_trades": f"t.wins + {_IS_WIN_EXPR.format(gross='t.gross')}",
    }
    return f"aggregate({days_col}, {struct_of(initial_state)}, (t, day) -> {struct_of(next_state)}, t -> {struct_of(result)})"
