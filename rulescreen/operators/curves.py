"""Equity curves, trades and drawdown episodes derived from compacted daily returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulescreen.functions.numeric import round_for_comparison, null_if_nan
from rulescreen.functions.sql import typed_literal, aliased_exprs

# Drawdowns within this tolerance count as equal; floating-point error can leave recovered equity just off its peak.
DRAWDOWN_TOLERANCE = 1e-9

_BRANCH_WINDOW_SPEC = "PARTITION BY branch ORDER BY trade_date"
_RUNNING_WINDOW = f"OVER ({_BRANCH_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"


def with_equity(df: DataFrame, factor_col: str, *partition_cols: str) -> DataFrame:
    """Add cumulative ``equity``, its running ``peak`` and ``drawdown``. Expects one row per group and day.

    All three are null where the factor is null. The peak starts at the first equity value, not at 1.
    """
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    has_factor = F.col(factor_col).isNotNull()
    return (
        df.withColumn(
            "equity", F.when(has_factor, F.product(factor_col).over(running_window))
        )
        .withColumn("peak", F.when(has_factor, F.max("equity").over(running_window)))
        .select(
            "*", *aliased_exprs(drawdown=null_if_nan("try_divide(equity, peak) - 1"))
        )
    )


def equity_curves(compacted: DataFrame) -> DataFrame:
    """Return the daily equity, peak and drawdown for each branch."""
    return with_equity(compacted, "factor", "branch").select(
        "branch", "trade_date", "equity", "peak", "drawdown"
    )


def compute_holding_periods(compacted: DataFrame) -> DataFrame:
    """Return one row per run of consecutive signals. A signal earns the next row's factor, so the exit is one row later."""
    entry_date_expr = (
        f"max(if(condition_met = 1 AND NOT held, trade_date, NULL)) {_RUNNING_WINDOW}"
    )
    return (
        compacted.select(
            "*",
            *aliased_exprs(
                held=f"lag(condition_met, 1, 0) OVER ({_BRANCH_WINDOW_SPEC}) = 1"
            ),
        )
        .where("condition_met = 1 OR held")
        .select("*", *aliased_exprs(entry_date=entry_date_expr))
        .groupBy("branch", "entry_date")
        .agg(
            *aliased_exprs(
                exit_date="max(if(condition_met = 0, trade_date, NULL))",
                signal_days="sum(condition_met)",
            ),
            F.product(F.expr("if(held, coalesce(factor, 1D), 1D)")).alias(
                "gross_return"
            ),
        )
    )


def drawdown_episodes(curves: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days below the peak in ``equity_curves``, with its trough and recovery."""
    is_underwater = f"drawdown < -{DRAWDOWN_TOLERANCE}"
    with_peak_dates = curves.where("drawdown IS NOT NULL").select(
        "branch",
        "trade_date",
        "drawdown",
        *aliased_exprs(
            peak_date=f"max(if({is_underwater}, NULL, trade_date)) {_RUNNING_WINDOW}",
            next_date=f"lead(trade_date) OVER ({_BRANCH_WINDOW_SPEC})",
        ),
    )
    return (
        with_peak_dates.where(is_underwater)
        .select(
            "*",
            *aliased_exprs(
                deepest="min(drawdown) OVER (PARTITION BY branch, peak_date)"
            ),
        )
        .groupBy("branch", "peak_date")
        .agg(
            *aliased_exprs(
                start_date="min(trade_date)",
                trough_date=f"min(trade_date) FILTER (WHERE drawdown - deepest <= {DRAWDOWN_TOLERANCE})",
                recovery_date="max_by(next_date, trade_date)",
                days_under_water="count(*)",
                depth="-min(drawdown)",
            )
        )
        .drop("peak_date")
    )


def cost_sweep(
    compacted: DataFrame, costs_bps: Sequence[int] = (0, 5, 10, 25)
) -> DataFrame:
    """Compute each branch's cumulative growth at each transaction cost, in basis points per entry and exit.

    At zero cost this equals the final equity. ``break_even_bps`` is the cost that exactly offsets the gain, and is
    null if there is no gain or no order.
    """
    with_order_flags = compacted.select(
        "*",
        *aliased_exprs(
            is_order=f"condition_met <> lag(condition_met, 1, 0) OVER ({_BRANCH_WINDOW_SPEC})"
        ),
    )
    gross_return = F.product(F.expr("coalesce(factor, 1D)")).alias("gross_return")
    totals = with_order_flags.groupBy("branch").agg(
        *aliased_exprs(orders="count_if(is_order)"), gross_return
    )
    is_profitable = f"{round_for_comparison('gross_return')} > 1"
    cost_metrics = aliased_exprs(
        after_costs="gross_return * pow(1 - cost_bps / 1e4, orders)",
        break_even_bps=f"if({is_profitable}, 1e4 * (1 - pow(gross_return, try_divide(-1, orders))), NULL)",
    )
    by_cost = totals.select(
        "*",
        *aliased_exprs(
            cost_bps=f"explode({typed_literal(list(costs_bps), 'array<int>')})"
        ),
    )
    return by_cost.select("branch", "cost_bps", "orders", "gross_return", *cost_metrics)
