"""Signal reports and parameter sensitivity analyses for evaluated rules."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.numeric import finite_or, is_finite, null_if_nan
from rulescreen.functions.returns import is_rule_triggered, gross_factor
from rulescreen.functions.sql import aliased_exprs, collect_sorted_structs
from rulescreen.operators.evaluation import Evaluation, RuleSet, evaluate_rsi
from rulescreen.operators.grid import explode_variants
from rulescreen.operators.streaks import MAX_LAGGED_STREAK, with_lagged_extremes


def current_signals(evaluation: Evaluation) -> DataFrame:
    """Return each rule's next action and number of consecutive triggered rows, as of its latest row."""
    latest_df = (
        evaluation.daily()
        .groupBy("series_id", "branch")
        .agg(
            *aliased_exprs(
                trade_date="max(trade_date)",
                indicator_value="max_by(indicator_value, row_no)",
                was_held="max_by(position, row_no) <=> 1",
                signal_days="max(row_no) - max(if(condition_met = 0, row_no, 0))",
            )
        )
    )
    action_expr = "if(signal_days > 0, if(was_held, 'hold', 'enter'), if(was_held, 'exit', 'cash'))"
    return latest_df.join(evaluation.rule_set.series, "series_id").select(
        "branch",
        "trading_ticker",
        "trade_date",
        "indicator_value",
        *aliased_exprs(action=action_expr),
        "signal_days",
    )


def signal_changes(evaluation: Evaluation) -> DataFrame:
    """Return one row per rule with at least one signal change, with its enter and exit ``alerts`` sorted by date."""
    return (
        evaluation.daily()
        .where("condition_met <> coalesce(position, 0)")
        .select("*", *aliased_exprs(action="if(condition_met = 1, 'enter', 'exit')"))
        .groupBy("series_id", "branch")
        .agg(
            *aliased_exprs(
                alerts=collect_sorted_structs("trade_date", "action", "close_price")
            )
        )
        .drop("series_id")
    )


def streak_length_sweep(
    rule_set: RuleSet, closes_df: DataFrame, longest: int = 5
) -> DataFrame:
    """Compute each RSI rule's signal days and total return, overriding its streak length with 1 to ``longest``."""
    if not 1 <= longest <= MAX_LAGGED_STREAK:
        raise ValueError(f"longest must be from 1 to {MAX_LAGGED_STREAK}.")
    evaluation = evaluate_rsi(replace(rule_set, longest_streak=longest), closes_df)
    sweep_df = evaluation.series_days.withColumn(
        "days", F.expr(f"explode(sequence(1, {longest}))")
    )
    return (
        replace(evaluation, series_days=with_lagged_extremes(sweep_df, longest))
        .daily()
        .groupBy("series_id", "branch", "days")
        .agg(
            *aliased_exprs(signal_days="sum(condition_met)"),
            _finite_product("trade_returns_day").alias("gross_return"),
        )
        .drop("series_id")
    )


def excess_over_buy_and_hold(evaluation: Evaluation) -> DataFrame:
    """Compare each rule's yearly gross return with buy-and-hold of its traded ticker over the same trading days."""
    yearly_df = (
        evaluation.daily()
        .groupBy(
            "series_id", "branch", *aliased_exprs(calendar_year="year(trade_date)")
        )
        .agg(
            *aliased_exprs(trading_days="count(*)"),
            _finite_product("trade_returns_day").alias("rule_gross"),
            _finite_product(gross_factor("1", "change")).alias("hold_gross"),
        )
    )
    return yearly_df.drop("series_id").select(
        "*",
        *aliased_exprs(excess_ratio=null_if_nan("try_divide(rule_gross, hold_gross)")),
    )


def threshold_sensitivity(evaluation: Evaluation) -> DataFrame:
    """Summarize days held and mean return for each period, direction and threshold in a grid evaluation.

    RSI has about a thousand distinct values, so days are pre-aggregated by the value that determines their
    position, and each series is reduced to the extremes that determine whether its rules ever trigger. Only
    these few aggregated rows are exploded by threshold.
    """
    factor_expr = gross_factor("1", "change")
    daily_df = evaluation.series_days.where(
        f"previous_lowest IS NOT NULL AND {is_finite('change')}"
    ).select(
        "series_id",
        "period",
        "previous_lowest",
        "previous_highest",
        *aliased_exprs(factor=factor_expr),
    )
    value_keys = ["period", "previous_lowest", "previous_highest"]
    series_keys = ["period", "series_id"]
    aggregated_df = daily_df.groupingSets(
        [value_keys, series_keys], *value_keys, "series_id"
    ).agg(
        *aliased_exprs(
            above="max(previous_lowest)",
            below="min(previous_highest)",
            days="count(*)",
            rises="count_if(factor > 1)",
            factor_sum="sum(factor)",
        )
    )
    # Add a placeholder row per period so that combinations that never trigger still appear in the output.
    periods_df = evaluation.rule_set.series.select("period").distinct()
    held_days_filter = "FILTER (WHERE fired AND series_id IS NULL)"
    return (
        aggregated_df.unionByName(periods_df, allowMissingColumns=True)
        .select("*", explode_variants())
        .select("*", *aliased_exprs(fired=is_rule_triggered("above", "below")))
        .groupBy("period", "direction", "threshold")
        .agg(
            *aliased_exprs(
                firing_branches="count_if(fired AND series_id IS NOT NULL)",
                held_days=f"coalesce(sum(days) {held_days_filter}, 0)",
                up_days=f"coalesce(sum(rises) {held_days_filter}, 0)",
                mean_factor=f"sum(factor_sum) {held_days_filter} / sum(days) {held_days_filter}",
            )
        )
    )


def _finite_product(factor_expr: str) -> Column:
    return F.product(F.expr(finite_or(factor_expr, "1D")))
