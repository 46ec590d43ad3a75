"""Pure-Python reference implementation that evaluates rules sequentially, one day at a time."""

import math
from collections import namedtuple
from itertools import product, takewhile

from tests.plain_loops import monthly, prices, returns
from tests.plain_loops.common import (
    Rule,
    decoded,
    finite,
    group_by,
    compound_returns,
    mean,
    compute_monthly_metrics,
    safe_divide,
    table,
)

Day = namedtuple("Day", "date value met position close move factor")


def is_rsi(rule):
    return rule.indicator == "rsi" and 2 <= rule.period <= 200


def evaluate_rule(rule, series, closes):
    traded_closes = closes.get(rule.traded, {})
    days = []
    streak = 0
    for date in sorted(series.keys() & traded_closes.keys()):
        value, close = series[date], traded_closes[date]
        meets_threshold = value is not None and (
            value > rule.threshold if rule.direction == ">" else value < rule.threshold
        )
        streak = streak + 1 if meets_threshold else 0
        position, price_ratio = (
            (days[-1].met, safe_divide(close, days[-1].close)) if days else (None, None)
        )
        factor = (
            None
            if price_ratio is None or (price_ratio, position) == (math.inf, 0)
            else 1 + position * (price_ratio - 1)
        )
        days.append(
            Day(
                date,
                value,
                int(streak >= rule.days),
                position,
                close,
                price_ratio,
                factor,
            )
        )
    return days


def evaluate_rsi_rules(rules, closes):
    rsi_rules = {branch: rule for branch, rule in rules.items() if is_rsi(rule)}
    series = {
        key: prices.rsi(closes.get(key[2], {}), key[1])
        for key in {rule[:3] for rule in rsi_rules.values()}
    }
    return {
        branch: days
        for branch, rule in rsi_rules.items()
        if (days := evaluate_rule(rule, series[rule[:3]], closes))
    }


def evaluate_custom_indicator_rules(rules, data_dir):
    series = prices.filed_series(data_dir)
    closes = prices.closes(data_dir)
    return {
        branch: days
        for branch, rule in rules.items()
        if (days := evaluate_rule(rule, series.get(rule[:3], {}), closes))
    }


def read_listed_rules(data_dir):
    return {
        branch: rule
        for branch in prices.entries(data_dir, "branch_list")
        if (rule := decoded(branch))
    }


def evaluate_listed_rules(data_dir):
    return evaluate_rsi_rules(read_listed_rules(data_dir), prices.closes(data_dir))


def build_grid_rules(data_dir):
    complete_rows = (
        row for row in sorted(table(data_dir, "indicator_spec")) if None not in row
    )
    periods = {
        name.lower(): range(first, last + 1) for _, name, first, last in complete_rows
    }
    available_tickers = prices.bars(data_dir).keys()
    signals, traded = (
        available_tickers & prices.entries(data_dir, name)
        for name in ("signal_tickers", "traded_tickers")
    )
    thresholds = [*range(1, 30), *range(75, 100)]
    grid = (
        fields
        for name in periods
        for fields in product(
            [name], periods[name], signals, "<>", thresholds, [1], traded
        )
    )
    return {"-".join(map(str, fields)): Rule(*fields) for fields in grid}


def aggregate_by_month(evaluated):
    for branch, days in evaluated.items():
        for month, month_days in group_by(days, lambda day: str(day.date)[:7]).items():
            yield branch, month, compute_monthly_metrics(
                [day.factor for day in month_days]
            ), month_days


def expected_evaluate_branches(data_dir):
    return [
        (branch, day.date, day.met, day.factor)
        for branch, days in evaluate_listed_rules(data_dir).items()
        for day in days
    ]


def expected_build_monthly_store(data_dir):
    return [
        (branch, month, *metrics)
        for branch, month, metrics, _ in aggregate_by_month(
            evaluate_listed_rules(data_dir)
        )
    ]


def expected_evaluate_net_returns(data_dir):
    for branch, days in evaluate_listed_rules(data_dir).items():
        for day in days:
            net_return = None if day.move is None else day.move - 1
            yield branch, day.date, day.met, day.position, day.close, (
                net_return if day.position else 0
            )


def expected_evaluate_custom_indicators(data_dir):
    evaluated = evaluate_custom_indicator_rules(read_listed_rules(data_dir), data_dir)
    return [
        (branch, day.date, day.value, day.met, day.factor)
        for branch, days in evaluated.items()
        for day in days
    ]


def expected_current_signals(data_dir):
    for branch, days in evaluate_listed_rules(data_dir).items():
        signals = [0, *(day.met for day in days)]
        action = ("cash", "enter", "exit", "hold")[2 * signals[-2] + signals[-1]]
        yield branch, decoded(branch).traded, days[-1].date, days[
            -1
        ].value, action, sum(takewhile(bool, signals[::-1]))


def expected_streak_length_sweep(data_dir):
    for streak in range(1, 6):
        rules = {
            branch: rule._replace(days=streak)
            for branch, rule in read_listed_rules(data_dir).items()
        }
        for branch, days in evaluate_rsi_rules(rules, prices.closes(data_dir)).items():
            yield branch, streak, sum(day.met for day in days), compound_returns(
                filter(finite, (day.factor for day in days))
            )


def expected_excess_over_buy_and_hold(data_dir):
    for branch, days in evaluate_listed_rules(data_dir).items():
        for year, year_days in group_by(days, lambda day: day.date.year).items():
            strategy, benchmark = (
                compound_returns(filter(finite, values))
                for values in zip(*((day.factor, day.move) for day in year_days))
            )
            yield branch, year, len(year_days), strategy, benchmark, (
                strategy / benchmark if benchmark else None
            )


def expected_threshold_sensitivity(data_dir):
    rules = {
        branch: rule
        for branch, rule in build_grid_rules(data_dir).items()
        if is_rsi(rule)
    }
    evaluated = evaluate_rsi_rules(rules, prices.closes(data_dir))
    branches_by_params = group_by(
        rules,
        lambda branch: (
            rules[branch].period,
            rules[branch].direction,
            rules[branch].threshold,
        ),
    )
    for key, branches in branches_by_params.items():
        in_market_factors = [
            [
                day.factor
                for day in evaluated.get(branch, ())
                if day.position and finite(day.factor)
            ]
            for branch in branches
        ]
        factors = [
            factor for branch_factors in in_market_factors for factor in branch_factors
        ]
        yield *key, sum(map(bool, in_market_factors)), len(factors), sum(
            factor > 1 for factor in factors
        ), mean(factors)


def expected_branches_to_recompute(data_dir):
    revisions = group_by(prices.expected_price_revisions(data_dir), lambda row: row[0])
    revised_since = {
        ticker: min(revisions[ticker])[1]
        for ticker in revisions.keys() & prices.get_refreshed_closes(data_dir).keys()
    }
    for branch, rule in read_listed_rules(data_dir).items():
        causes = {
            role: revised_since[getattr(rule, role)]
            for role in ("signal", "traded")
            if getattr(rule, role) in revised_since
        }
        if causes and is_rsi(rule):
            yield branch, "both" if len(causes) == 2 else min(causes), min(
                causes.values()
            )


def expected_nightly_update(data_dir):
    affected = {row[0] for row in expected_branches_to_recompute(data_dir)}
    evaluated = evaluate_rsi_rules(
        read_listed_rules(data_dir),
        prices.closes(data_dir) | prices.get_refreshed_closes(data_dir),
    )
    for branch, month, metrics, days in aggregate_by_month(evaluated):
        yield branch, month, *metrics, len(days), sum(
            day.met for day in days
        ), branch in affected


def expected_publish_rule_files(data_dir):
    evaluated = evaluate_custom_indicator_rules(
        read_listed_rules(data_dir), data_dir
    ) | evaluate_listed_rules(data_dir)
    ordered_branches = [
        branch for branch in read_listed_rules(data_dir) if branch in evaluated
    ]
    for branch, month, metrics, days in aggregate_by_month(evaluated):
        factor_sum = sum(day.factor for day in days if finite(day.factor))
        yield ordered_branches.index(branch) // 500, branch, month, *metrics, len(
            days
        ), factor_sum


def expected_screen_all_indicators(data_dir):
    rules = build_grid_rules(data_dir)
    metrics_by_branch = {}
    custom_rules = {branch: rule for branch, rule in rules.items() if not is_rsi(rule)}
    evaluated = evaluate_custom_indicator_rules(
        custom_rules, data_dir
    ) | evaluate_rsi_rules(rules, prices.closes(data_dir))
    days_in_2024 = {
        branch: [day for day in days if day.date.year == 2024]
        for branch, days in evaluated.items()
    }
    for branch, month, month_metrics, _ in aggregate_by_month(days_in_2024):
        metrics_by_branch.setdefault(branch, {})[month] = month_metrics
    for branch, rank, *metrics in monthly.report(
        metrics_by_branch, ("2024-01", "2024-03"), ("2024-04", "2024-06")
    ):
        yield branch, rank and rules[branch].indicator, rank, *metrics


def expected_align_pair_calendar(data_dir):
    closes = prices.closes(data_dir)
    for signal, traded in {
        (rule.signal, rule.traded) for rule in read_listed_rules(data_dir).values()
    }:
        common_dates = sorted(
            closes.get(signal, {}).keys() & closes.get(traded, {}).keys()
        )
        for prev_date, date in zip([None, *common_dates], common_dates):
            price_ratio = prev_date and safe_divide(
                closes[traded][date], closes[traded][prev_date]
            )
            gap_and_return = prev_date and (date - prev_date).days, (
                None if price_ratio is None else price_ratio - 1
            )
            yield signal, traded, date, closes[signal][date], closes[traded][
                date
            ], *gap_and_return


def expected_build_monthly_gross_store(data_dir):
    for branch, month, _, days in aggregate_by_month(evaluate_listed_rules(data_dir)):
        gross_return = compound_returns(day.factor for day in days)
        yield branch, month, None if math.isnan(gross_return) else gross_return


def expected_append_daily_store(data_dir):
    stored = group_by(table(data_dir, "daily_returns"), lambda row: row.branch)
    evaluated = evaluate_listed_rules(data_dir)
    for branch in stored.keys() | evaluated.keys():
        old_rows, new_days = stored.get(branch, []), evaluated.get(branch, [])
        dates = {row.trade_date for row in old_rows} | {day.date for day in new_days}
        yield branch, len(old_rows), len(new_days), len(dates), sum(
            filter(finite, (d.move if d.position else 1 for d in new_days))
        )


def expected_apply_list_edits(data_dir):
    stored = returns.histories(data_dir)
    listed = prices.entries(data_dir, "branch_list")
    evaluated = evaluate_listed_rules(data_dir)
    outcomes = dict.fromkeys(stored, ("dropped", [])) | dict.fromkeys(
        listed, ("failed", [])
    )
    outcomes |= {branch: ("added", days) for branch, days in evaluated.items()}
    outcomes |= {
        branch: ("kept", stored[branch]) for branch in listed if branch in stored
    }
    for branch, (status, days) in outcomes.items():
        monthly_rows = [
            metrics for _, _, metrics, _ in aggregate_by_month({branch: days})
        ]
        summary = (
            compound_returns(row[3] for row in monthly_rows) if monthly_rows else None
        ), mean(row[1] for row in monthly_rows)
        yield branch, status, len(days), sum(day.met for day in days), len(
            monthly_rows
        ), *summary
