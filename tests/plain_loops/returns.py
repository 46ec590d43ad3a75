"""Reference implementations for the daily return and walk-forward queries, recomputing each window from scratch."""

import calendar
import math
from bisect import bisect_left
from collections import namedtuple
from datetime import date, timedelta
from functools import cache
from itertools import groupby, pairwise, product
from statistics import correlation

from tests.plain_loops.common import (
    rank_by_score,
    decoded,
    compute_max_drawdown,
    compute_equity_curve,
    finite,
    group_by,
    compound_returns,
    mean,
    compute_monthly_metrics,
    safe_divide,
    table,
)
from tests.plain_loops.prices import entries

Day = namedtuple("Day", "date met factor")
Score = namedtuple("Score", "gain cagr drawdown romad")
Pick = namedtuple("Pick", "branch rank back forward")
ANCHORS = [date(year, month, 1) for year in range(2000, 2024) for month in range(1, 13)]


@cache
def histories(folder):
    latest = {}
    for branch, day, _, condition_met, factor in sorted(
        table(folder, "daily_returns"), key=lambda row: row[1:3]
    ):
        clean_factor = (
            1.0
            if factor in (math.inf, -math.inf)
            else factor if finite(factor) and factor >= 0 else None
        )
        latest.setdefault(branch, {})[day] = Day(
            day, int(condition_met == 1), clean_factor
        )
    return {branch: list(days.values()) for branch, days in latest.items()}


def window(days, first, last):
    return days[bisect_left(days, (first,)) : bisect_left(days, (last + timedelta(1),))]


def get_month_end(day):
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def compute_drawdown_curve(factors):
    equity, peak = 1, 0
    for factor in factors:
        if factor is not None:
            equity *= factor
            peak = max(peak, equity)
        yield (
            (None, None, None)
            if factor is None
            else (equity, peak, equity / peak - 1 if peak else None)
        )


def find_consecutive_runs(rows, predicate):
    """Return each run of consecutive rows matching the predicate, paired with a list holding the next row, if any."""
    runs = [list(run) for _, run in groupby(rows, predicate)]
    return [
        (run, next_run[:1])
        for run, next_run in pairwise([*runs, []])
        if predicate(run[0])
    ]


def geometric(days, calendar_days):
    factors = [day.factor for day in days]
    cagr = 100 * (compound_returns(factors) ** (252 / len(days)) - 1)
    max_drawdown = compute_max_drawdown(factors)
    return Score(
        None,
        cagr,
        None,
        safe_divide(cagr * math.sqrt(252 / calendar_days) / 100, max_drawdown),
    )


def geometric_by_rows(days, _):
    return geometric(days, len(days))


def linear(days, _):
    if not (equity_curve := compute_equity_curve(day.factor for day in days)):
        return Score(None, None, None, None)
    gain = 100 * (equity_curve[-1] - 1)
    return Score(
        gain,
        gain * 252 / len(equity_curve),
        100 * min(equity_curve),
        safe_divide(gain, min(equity_curve)),
    )


def linear_with_nulls_in_cash(days, _):
    return linear(
        [day._replace(factor=1.0) if day.factor is None else day for day in days], None
    )


def by_elapsed_time(days, _):
    factors = [day.factor for day in days]
    elapsed_days = (days[-1].date - days[0].date).days
    gross = compound_returns(factors)
    max_drawdown = compute_max_drawdown(factors)
    cagr = gross ** (365.25 / elapsed_days) - 1 if elapsed_days else None
    return Score(
        gross - 1,
        cagr,
        max_drawdown and -max_drawdown,
        safe_divide(gross - 1, max_drawdown),
    )


def select_top_rules(stored, score, start, anchor, end, min_cagr=10, top_n=100):
    def score_window(first, last):
        days_by_branch = {
            branch: window(days, first, last) for branch, days in stored.items()
        }
        return {
            branch: score(days, (last - first).days + 1)
            for branch, days in days_by_branch.items()
            if days
        }

    back = score_window(start, anchor - timedelta(1))
    forward = score_window(anchor, end)
    ranked = rank_by_score(
        {
            branch: metrics.romad
            for branch, metrics in back.items()
            if round(metrics.cagr or 0, 6) >= min_cagr
        }
    )
    return [
        Pick(branch, rank, back[branch], forward.get(branch))
        for rank, branch in enumerate(ranked[:top_n], 1)
    ]


@cache
def monthly_picks(folder, anchor, look_back=90):
    start = (anchor - timedelta(look_back)).replace(day=1)
    return select_top_rules(
        histories(folder), geometric, start, anchor, anchor + timedelta(30)
    )


def averages(picks):
    evaluated = [pick for pick in picks if pick.forward]
    means = mean(pick.back.cagr for pick in evaluated), mean(
        pick.forward.cagr for pick in evaluated
    )
    return [(len(evaluated), *means)] if evaluated else []


def evaluate_single_anchor(folder, score, min_cagr):
    anchor = date(2019, 1, 1)
    horizon = timedelta(3650)
    prior_month = (date(2018, 12, 1), date(2018, 12, 31))
    active = {
        branch: days
        for branch, days in histories(folder).items()
        if window(days, *prior_month)
    }
    picks = select_top_rules(
        active, score, anchor - horizon, anchor, anchor + horizon, min_cagr, 5000
    )
    return [
        (pick.branch, pick.rank, *pick.back, *pick.forward)
        for pick in picks
        if pick.forward
    ]


def get_daily_holdings(folder):
    """Yield each walk-forward trading day, the rules selected for its month, and their available rows for that day."""
    stored = histories(folder)
    for day in sorted(
        {
            row.date
            for days in stored.values()
            for row in days
            if 2000 <= row.date.year <= 2023
        }
    ):
        picks = monthly_picks(folder, day.replace(day=1))
        yield day, picks, {
            pick.branch: row
            for pick in picks
            for row in window(stored[pick.branch], day, day)
        }


def expected_equity_drawdown_curve(folder):
    for branch, days in histories(folder).items():
        yield from (
            (branch, day.date, *point)
            for day, point in zip(
                days, compute_drawdown_curve(day.factor for day in days)
            )
        )


def expected_holding_spells(folder):
    for branch, days in histories(folder).items():
        for holding_period, exit_rows in find_consecutive_runs(
            days, lambda day: day.met
        ):
            gross = compound_returns(
                day.factor for day in holding_period[1:] + exit_rows
            )
            yield branch, holding_period[0].date, (
                exit_rows[0].date if exit_rows else None
            ), len(holding_period), gross


def expected_drawdown_episodes(folder):
    points = (
        row for row in expected_equity_drawdown_curve(folder) if row[4] is not None
    )
    for branch, rows in group_by(points, lambda row: row[0]).items():
        for episode, recovery in find_consecutive_runs(
            [(row[1], row[4]) for row in rows], lambda point: point[1] < -1e-9
        ):
            trough_drawdown = min(drawdown for _, drawdown in episode)
            trough_date = next(
                day for day, drawdown in episode if drawdown - trough_drawdown <= 1e-9
            )
            yield branch, episode[0][0], trough_date, (
                recovery[0][0] if recovery else None
            ), len(episode), -trough_drawdown


def expected_transaction_cost_sweep(folder):
    for (branch, days), cost_bps in product(histories(folder).items(), (0, 5, 10, 25)):
        order_count = sum(
            prev != curr for prev, curr in pairwise([0, *(day.met for day in days)])
        )
        gross = compound_returns(day.factor for day in days)
        break_even_bps = (
            1e4 * (1 - gross ** (-1 / order_count))
            if order_count and round(gross, 6) > 1
            else None
        )
        yield branch, cost_bps, order_count, gross, gross * (
            1 - cost_bps / 1e4
        ) ** order_count, break_even_bps


def expected_audit_store_runs(folder):
    stored = sorted(table(folder, "daily_returns"), key=lambda row: row.run_id)
    latest = {row[:2]: row for row in stored}
    for run_id, rows in group_by(stored, lambda row: row.run_id).items():
        rows_by_key = {row[:2]: row for row in rows}
        changed_flags = [
            repr(row[3:]) != repr(latest[key][3:])
            for key, row in rows_by_key.items()
            if latest[key].run_id > run_id
        ]
        yield run_id, len(rows), len({row.branch for row in rows}), len(rows) - len(
            rows_by_key
        ), len(changed_flags), sum(changed_flags)


def expected_duplicate_signal_groups(folder):
    for days, branches in group_by(
        histories(folder), lambda branch: tuple(histories(folder)[branch])
    ).items():
        yield from (
            (branch, min(branches), len(branches), sum(day.met for day in days))
            for branch in branches
        )


def expected_incremental_monthly_update(folder):
    runs = group_by(table(folder, "daily_returns"), lambda row: row.run_id)
    updated_keys = {
        (row.branch, str(row.trade_date)[:7])
        for row in runs.get(max(runs, default=0), ())
    }
    for branch, days in histories(folder).items():
        for month, month_days in group_by(days, lambda day: str(day.date)[:7]).items():
            yield branch, month, *compute_monthly_metrics(
                [day.factor for day in month_days]
            ), (branch, month) in updated_keys


def expected_single_anchor_linear(folder):
    return evaluate_single_anchor(folder, linear, 5)


def expected_single_anchor_calendar(folder):
    return [row[:8] for row in evaluate_single_anchor(folder, by_elapsed_time, 0.05)]


def expected_merge_walk_summaries(folder):
    stored = histories(folder)
    months = {day.date.replace(day=1) for days in stored.values() for day in days}
    for anchor in ANCHORS:
        start, strict_start = (
            (anchor - timedelta(days)).replace(day=1) for days in (90, 1080)
        )
        end, strict_end = (
            get_month_end(anchor + timedelta(days)) for days in (30, 1080)
        )
        results_by_mode = {
            "snap_start": (anchor + timedelta(30), monthly_picks(folder, anchor)),
            "whole_months": (
                end,
                select_top_rules(stored, geometric_by_rows, start, anchor, end),
            ),
        }
        required_months = {
            (strict_start + timedelta(days)).replace(day=1)
            for days in range(0, (strict_end - strict_start).days, 20)
        }
        if anchor >= date(2006, 2, 1) and required_months <= months:
            results_by_mode["whole_months_strict"] = strict_end, select_top_rules(
                stored,
                linear_with_nulls_in_cash,
                strict_start,
                anchor,
                strict_end,
                5,
                5000,
            )
        for mode, (last, picks) in results_by_mode.items():
            yield from (
                (mode, f"{anchor:%Y-%m}", last, *row) for row in averages(picks)
            )


def expected_walk_forward_window_sweep(folder):
    for look_back, top_n, anchor in product((30, 90, 180, 360), (10, 100), ANCHORS):
        yield from (
            (look_back, top_n, anchor, *row)
            for row in averages(monthly_picks(folder, anchor, look_back)[:top_n])
        )


def expected_walk_forward_equity(folder):
    factors_by_day = {
        day: [row.factor for row in rows.values() if finite(row.factor)]
        for day, _, rows in get_daily_holdings(folder)
    }
    factors = [mean(day_factors or [1]) for day_factors in factors_by_day.values()]
    for (day, day_factors), factor, (equity, _, drawdown) in zip(
        factors_by_day.items(), factors, compute_drawdown_curve(factors)
    ):
        yield day, len(day_factors), factor, equity, drawdown


def expected_winner_target_weights(folder):
    prev_weights = {}
    for day, picks, rows in get_daily_holdings(folder):
        target_tickers = [
            decoded(branch).traded
            for branch, row in rows.items()
            if row.met and decoded(branch)
        ]
        weights = {
            ticker: target_tickers.count(ticker) / len(picks)
            for ticker in target_tickers
        }
        for ticker in weights | prev_weights:
            weight = weights.get(ticker, 0)
            yield day, ticker, target_tickers.count(
                ticker
            ), weight, weight - prev_weights.get(ticker, 0)
        prev_weights = weights


def expected_winner_turnover(folder):
    selections = [
        {pick.branch for pick in monthly_picks(folder, anchor)} for anchor in ANCHORS
    ]
    for anchor, (old, new) in zip(ANCHORS, pairwise([set(), *selections])):
        yield anchor, len(new), len(new & old), len(new - old), len(
            old - new
        ), safe_divide(len(new - old), len(new))


def expected_rank_persistence(folder):
    for anchor in ANCHORS:
        start = (anchor - timedelta(90)).replace(day=1)
        all_picks = select_top_rules(
            histories(folder),
            geometric,
            start,
            anchor,
            anchor + timedelta(30),
            -math.inf,
            None,
        )
        if pairs := [
            (round(pick.back.cagr, 6), round(pick.forward.cagr, 6))
            for pick in all_picks
            if pick.forward
        ]:
            has_variance = all(len(set(cagrs)) > 1 for cagrs in zip(*pairs))
            yield anchor, len(pairs), (
                correlation(*zip(*pairs), method="ranked") if has_variance else None
            )


def expected_scan_returns_pruned(folder):
    listed = entries(folder, "branch_list")
    for row in table(folder, "daily_returns"):
        if row.branch in listed and date(2023, 9, 2) <= row.trade_date <= date(
            2023, 12, 31
        ):
            yield *row, "back" if row.trade_date.month < 12 else "forward"


def expected_walk_window_coverage(folder):
    rows_by_month = group_by(
        table(folder, "daily_returns"), lambda row: row.trade_date.replace(day=1)
    )
    horizons = {"exact": (3650, 3650), "snap_start": (90, 30), "whole_months": (90, 30)}
    for (mode, (back_days, forward_days)), anchor in product(
        {**horizons, "whole_months_strict": (1080, 1080)}.items(), ANCHORS
    ):
        start, end = anchor - timedelta(back_days), anchor + timedelta(forward_days)
        start, end = start if mode == "exact" else start.replace(day=1), (
            get_month_end(end) if "whole" in mode else end
        )
        sample_dates = [
            end,
            *(start + timedelta(days) for days in range(0, (end - start).days, 20)),
        ]
        required_months = {day.replace(day=1) for day in sample_dates}
        active = {
            row.branch
            for row in rows_by_month.get((anchor - timedelta(1)).replace(day=1), ())
        }
        yield mode, anchor, start, end, len(required_months), len(
            required_months & set(rows_by_month)
        ), required_months <= set(rows_by_month), len(active)


def expected_concurrent_store_load(folder):
    runs = sorted(
        group_by(table(folder, "daily_returns"), lambda row: row.run_id).items()
    )
    store = {}
    for batch in (runs[: math.ceil(len(runs) / 2)], runs[math.ceil(len(runs) / 2) :]):
        latest = {row[:2]: row for _, rows in batch for row in rows}
        store |= group_by(
            latest.values(), lambda row: (row.branch, str(row.trade_date)[:7])
        )
    for key, rows in store.items():
        gross = compound_returns(
            row[4] for row in rows if finite(row[4]) and row[4] >= 0
        )
        yield *key, len(rows), sum(row.condition_met == 1 for row in rows), max(
            row.run_id for row in rows
        ), gross


def expected_rule_fact_sheets(folder):
    holding_periods = group_by(
        expected_holding_spells(folder), lambda period: period[0]
    )
    for branch in histories(folder).keys() & entries(folder, "branch_list"):
        days = histories(folder)[branch]
        first, last, factors = days[0].date, days[-1].date, [day.factor for day in days]
        monthly_returns = [
            compound_returns(day.factor for day in month_days)
            for month_days in group_by(days, lambda day: str(day.date)[:7]).values()
        ]
        missing_month_count = (
            12 * (last.year - first.year)
            + last.month
            - first.month
            + 1
            - len(monthly_returns)
        )
        ratios = (
            compound_returns(factors) - 1,
            compound_returns(factors) ** (252 / len(days)) - 1,
            compute_max_drawdown(factors),
        )
        percentages = [
            ratio and 100 * ratio
            for ratio in (*ratios, mean(factor != 1 for factor in factors))
        ]
        wins = [round(period[-1], 6) > 1 for period in holding_periods.get(branch, ())]
        yield branch, len(days), first, last, missing_month_count, *percentages, len(
            wins
        ), sum(wins), min(monthly_returns)
