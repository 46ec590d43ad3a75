"""Walk-forward diagnostics: parameter sweeps, the implied portfolio and rank stability."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.dates import month_end, truncate_to_month, is_in_date_range
from rulescreen.functions.numeric import clamp_correlation
from rulescreen.functions.sql import typed_literal, aliased_exprs, struct_of
from rulescreen.operators import daily
from rulescreen.operators.branches import well_formed
from rulescreen.operators.curves import with_equity
from rulescreen.operators.ranking import with_tie_bounds
from rulescreen.operators.walk import (
    pick_winners,
    score_windows,
    summarize_winners,
    walk_forward,
    walk_winners,
    window_bounds,
)
from rulescreen.session import materialize
from rulescreen.settings import SIDES, WalkForwardConfig


def window_metrics(rule_months: DataFrame, walk: WalkForwardConfig) -> DataFrame:
    """Return all walk-forward metrics, with one row per anchor, ``side`` and branch that has data."""
    metrics = ("cum_return", "cagr", "max_drawdown", "percent_days_in_market", "romad")
    unpivoted = _unpivot_sides(
        score_windows(rule_months, walk, in_market=True), ["rows", *metrics]
    ).where("rows > 0")
    return unpivoted.select(
        "anchor", "side", "branch", *aliased_exprs(days="rows"), *metrics
    )


def window_sweep(
    rule_months: DataFrame,
    walk: WalkForwardConfig,
    look_backs: Sequence[int] = (30, 90, 180, 360),
    top_n_values: Sequence[int] = (10, 100),
) -> DataFrame:
    """Summarize the walk for every combination of look-back and top N, in one pass over the returns."""
    scores = score_windows(
        rule_months, *[replace(walk, look_back_days=days) for days in look_backs]
    )
    param_cols = aliased_exprs(
        look_back_days=f"{typed_literal(list(look_backs), 'array<int>')}[walk_no]",
        top_n=f"explode({typed_literal(list(top_n_values), 'array<int>')})",
    )
    ranked = pick_winners(scores, replace(walk, top_n=max(top_n_values))).select(
        "*", *param_cols
    )
    winners = ranked.where("rank <= top_n AND forward_rows > 0")
    return summarize_winners(winners, "look_back_days", "top_n").drop(
        "period", "forward_end"
    )


def merged_summaries(
    rule_months: DataFrame, walks: Sequence[WalkForwardConfig]
) -> DataFrame:
    """Union the summaries of several walks, labeling each with its ``mode``."""
    rule_months = materialize(rule_months)
    summaries = [
        summarize_winners(walk_forward(rule_months, walk)).select(
            F.lit(walk.mode).alias("mode"), "*"
        )
        for walk in walks
    ]
    return reduce(DataFrame.unionByName, summaries).drop("anchor")


def portfolio_equity(rule_months: DataFrame, walk: WalkForwardConfig) -> DataFrame:
    """Compute the daily equity of an equal-weight portfolio that holds each anchor's winners for that month.

    The result has only one row per trading day, so it is safe to compound over an unpartitioned window.
    """
    rule_months = materialize(rule_months)
    holding_months = rule_months.where(
        is_in_date_range("month_start", walk.anchors[0], month_end(walk.anchors[-1]))
    )
    holdings = walk_forward(rule_months, walk).select(
        "branch", *aliased_exprs(month_start="anchor")
    )
    daily_factors = holding_months.join(
        holdings, ["branch", "month_start"], "left_semi"
    ).selectExpr("inline(arrays_zip(dates, factors)) AS (trade_date, factor)")
    trading_days = holding_months.select(
        *aliased_exprs(trade_date="explode(dates)", factor="double(NULL)")
    )
    portfolio = (
        daily_factors.unionByName(trading_days)
        .groupBy("trade_date")
        .agg(
            *aliased_exprs(
                members="count(factor)", portfolio_factor="coalesce(avg(factor), 1D)"
            )
        )
    )
    return with_equity(portfolio, "portfolio_factor").drop("peak")


def target_weights(daily_returns: DataFrame, walk: WalkForwardConfig) -> DataFrame:
    """Net the signals of each month's winners into a daily ``target_weight`` and ``order_weight`` per traded ticker.

    Each winner gets an equal allocation, held in cash unless its signal fires. A ticker has a row for each day its
    weight is positive, and for the next trading day, when it is sold.
    """
    period_returns = daily_returns.where(
        is_in_date_range("trade_date", walk.anchors[0], month_end(walk.anchors[-1]))
    )
    allocation_cols = aliased_exprs(
        month_start="anchor", picks="count(*) OVER (PARTITION BY walk_no, anchor)"
    )
    winners = materialize(
        well_formed(
            walk_winners(daily.rule_months(daily_returns), walk).select(
                "branch", *allocation_cols
            )
        )
    )
    signals = daily.compact(
        daily.filter_by_branch_months(
            period_returns, winners.select("branch", "month_start")
        )
    ).where("condition_met = 1")
    targets = (
        signals.select("*", *aliased_exprs(month_start=truncate_to_month("trade_date")))
        .join(winners, ["branch", "month_start"])
        .groupBy("trade_date", "trading_ticker")
        .agg(*aliased_exprs(rules="count(*)", weight="count(*) / max(picks)"))
    )
    # The unpartitioned window is safe because it only has one row per trading day.
    next_day = aliased_exprs(next_day="lead(trade_date) OVER (ORDER BY trade_date)")
    trading_days = period_returns.select("trade_date").distinct().select("*", *next_day)
    entry_exit_expr = "stack(2, trade_date, rules, weight, next_day, 0L, -weight) AS (trade_date, rules, change)"
    weight_changes = (
        targets.join(trading_days, "trade_date")
        .selectExpr("trading_ticker", entry_exit_expr)
        .dropna()
    )
    agg_cols = aliased_exprs(
        firing_rules="sum(rules)",
        target_weight="greatest(max(change), 0D)",
        order_weight="sum(change)",
    )
    return weight_changes.groupBy("trade_date", "trading_ticker").agg(*agg_cols)


def winner_turnover(rule_months: DataFrame, walk: WalkForwardConfig) -> DataFrame:
    """Count the winners retained, added and dropped at each anchor, relative to the previous anchor."""
    memberships = walk_winners(rule_months, walk).selectExpr(
        "branch",
        "stack(2, anchor, true, add_months(anchor, 1), false) AS (anchor, is_current)",
    )
    transitions = memberships.groupBy("anchor", "branch").agg(
        *aliased_exprs(now="bool_or(is_current)", before="bool_or(NOT is_current)")
    )
    anchors = window_bounds(rule_months.sparkSession, [walk]).select("anchor")
    return (
        transitions.where(is_in_date_range("anchor", walk.anchors[0], walk.anchors[-1]))
        .unionByName(anchors, allowMissingColumns=True)
        .groupBy("anchor")
        .agg(
            *aliased_exprs(
                winners="count_if(now)",
                kept="count_if(now AND before)",
                entered="count_if(now AND NOT before)",
                dropped="count_if(before AND NOT now)",
            )
        )
        .select("*", *aliased_exprs(turnover="try_divide(entered, winners)"))
    )


def rank_persistence(rule_months: DataFrame, walk: WalkForwardConfig) -> DataFrame:
    """Compute the Spearman correlation between back and forward CAGR across all branches, per anchor."""
    paired_scores = score_windows(rule_months, walk).where(
        "back_rows > 0 AND forward_rows > 0"
    )
    tie_bounds = with_tie_bounds(
        _unpivot_sides(paired_scores, ["cagr"]), "cagr", ["anchor", "side"]
    )
    ranks = tie_bounds.groupBy("anchor", "branch").agg(
        *aliased_exprs(
            **{
                side: f"max((first_tied + last_tied) / 2) FILTER (WHERE side = '{side}')"
                for side in SIDES
            }
        )
    )
    pearson_expr = (
        "try_divide(covar_pop(back, forward), sqrt(var_pop(back) * var_pop(forward)))"
    )
    return (
        ranks.groupBy("anchor")
        .agg(*aliased_exprs(branches="count(*)", r=pearson_expr))
        .select(
            "anchor",
            "branches",
            *aliased_exprs(rank_correlation=clamp_correlation("r")),
        )
    )


def latest_winners(rule_months: DataFrame, walk: WalkForwardConfig) -> DataFrame:
    """Return the winning branches of the latest anchor that has walk-forward results."""
    winners_by_anchor = (
        walk_forward(rule_months, walk)
        .groupBy("anchor")
        .agg(*aliased_exprs(branches="collect_list(branch)"))
    )
    return winners_by_anchor.agg(
        *aliased_exprs(branches="max_by(branches, anchor)")
    ).select(*aliased_exprs(branch="explode(branches)"))


def _unpivot_sides(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the ``back_`` and ``forward_`` columns of the given metrics into one row per side."""
    structs = [
        struct_of(
            {"side": f"'{side}'", **{metric: f"{side}_{metric}" for metric in metrics}}
        )
        for side in SIDES
    ]
    return scores.selectExpr("anchor", "branch", f"inline(array({', '.join(structs)}))")
