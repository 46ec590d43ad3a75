"""Reference implementations for the monthly metrics and screening queries."""

import re
from collections import Counter, namedtuple
from decimal import Decimal
from functools import cache
from itertools import combinations, product
from statistics import correlation

from tests.plain_loops.common import (
    rank_by_score,
    decoded,
    compute_equity_curve,
    finite,
    group_by,
    compound_returns,
    mean,
    table,
)

BACK = ("2010-02", "2015-12")
FORWARD = ("2015-01", "2018-06")
Rollup = namedtuple("Rollup", "cagr share calmar percent returns", defaults=[None] * 5)


def read_valid_month_rows(folder):
    rows = sorted(
        table(folder, "monthly_shards"), key=lambda row: (row.month_year, row.shard_no)
    )
    return [
        row
        for row in rows
        if re.fullmatch(r"(?!0000)\d{4}-(0[1-9]|1[0-2])", row.month_year)
    ]


@cache
def usable_cells(folder):
    cells = {}
    for branch, month, _, cell in read_valid_month_rows(folder):
        if len(cell or ()) == 4 and finite(cell[1]) and finite(cell[3]):
            cells.setdefault(branch, {})[month] = cell
    return cells


def compute_rollups(cells, window):
    months = sorted(
        {
            month
            for branch_cells in cells.values()
            for month in branch_cells
            if window[0] <= month <= window[1]
        }
    )
    rollups = {}
    for branch, branch_cells in cells.items():
        if months and branch_cells.keys() >= set(months):
            returns = [branch_cells[month][3] for month in months]
            exposure = mean(branch_cells[month][1] for month in months)
            return_pct = 100 * (compound_returns(returns) - 1)
            cagr = return_pct / (len(months) / 12)
            rollups[branch] = Rollup(
                cagr,
                exposure,
                cagr / max(100 * (1 - min(compute_equity_curve(returns))), 1),
                return_pct,
                returns,
            )
    return rollups


def compute_back_forward_rollups(folder):
    return compute_rollups(usable_cells(folder), BACK), compute_rollups(
        usable_cells(folder), FORWARD
    )


def winners(back, min_cagr=1, min_exposure=0.03):
    ranked = rank_by_score({branch: rollup.cagr for branch, rollup in back.items()})
    return [
        branch
        for branch in ranked
        if round(back[branch].cagr, 6) >= min_cagr
        and round(back[branch].share, 6) >= min_exposure
    ]


def summarize_selection(branches, back, forward):
    forward_cagrs = [forward[branch].cagr for branch in branches if branch in forward]
    return (
        len(branches),
        len(forward_cagrs),
        mean(back[branch].cagr for branch in branches),
        mean(forward_cagrs),
    )


def report(cells, *windows):
    back, forward = (compute_rollups(cells, window) for window in windows)
    rows = [
        (branch, rank, *back[branch][:4], *forward.get(branch, Rollup())[:4])
        for rank, branch in enumerate(winners(back), 1)
    ]
    return [
        *rows,
        ("avg", None, *(mean(row[column] for row in rows) for column in range(2, 10))),
    ]


def find_neighbors(back):
    def are_neighbors(left, right):
        left_rule = decoded(left)
        right_rule = decoded(right)
        threshold_diff = abs(Decimal(left.split("-")[4]) - Decimal(right.split("-")[4]))
        other_fields_match = left_rule._replace(
            period=0, threshold=0
        ) == right_rule._replace(period=0, threshold=0)
        return (
            left != right
            and other_fields_match
            and max(threshold_diff, abs(left_rule.period - right_rule.period)) <= 1
        )

    branches = list(filter(decoded, back))
    return {
        branch: [other for other in branches if are_neighbors(branch, other)]
        for branch in branches
    }


def expected_back_forward_report(folder):
    return report(usable_cells(folder), BACK, FORWARD)


def expected_clean_monthly_metrics(folder):
    rows = read_valid_month_rows(folder)
    latest = {
        (branch, month): cell for branch, month, _, cell in rows if cell is not None
    }
    for key in product({row.branch for row in rows}, {row.month_year for row in rows}):
        values_with_defaults = zip(
            [*latest.get(key, ()), None, None, None, None], (0, 0, 0, 1)
        )
        yield *key, *(
            value if finite(value) else default
            for value, default in values_with_defaults
        ), key not in latest


def expected_survivorship_report(folder):
    filled = group_by(expected_clean_monthly_metrics(folder), lambda row: row[0])
    strict_ranks = {
        branch: rank for branch, rank, *_ in expected_back_forward_report(folder)
    }
    cells = {
        branch: {row[1]: row[2:6] for row in rows} for branch, rows in filled.items()
    }
    for branch, rank, *metrics in report(cells, BACK, FORWARD):
        missing_months = [row[1] for row in filled.get(branch, ()) if row[6]]
        missing_counts = [
            rank and sum(first <= month <= last for month in missing_months)
            for first, last in (BACK, FORWARD)
        ]
        yield branch, rank, strict_ranks.get(branch), *missing_counts, *metrics


def expected_metrics_gross(folder):
    cells = usable_cells(folder)
    stored_months = sorted(
        {month for branch_cells in cells.values() for month in branch_cells}
    )
    windows = ("2010-02", "2010-12"), ("2011-01", "2011-03")
    window_months = [
        [month for month in stored_months if first <= month <= last]
        for first, last in windows
    ]
    for branch, branch_cells in cells.items():
        returns = {month: cell[3] for month, cell in branch_cells.items()}
        yield branch, *(
            (
                compound_returns(map(returns.get, months))
                if months[-1] in branch_cells
                else None
            )
            for months in window_months
        )


def expected_trailing_year_ranks(folder):
    trailing_years = []
    for branch, branch_cells in usable_cells(folder).items():
        for month in branch_cells:
            end_index = int(month[:4]) * 12 + int(month[5:]) - 1
            cells = [
                branch_cells.get(f"{index // 12:04}-{index % 12 + 1:02}")
                for index in range(end_index - 11, end_index + 1)
            ]
            if all(cells):
                trailing_years.append(
                    (
                        branch,
                        month,
                        compound_returns(cell[3] for cell in cells),
                        mean(cell[1] for cell in cells),
                    )
                )
    for rows in group_by(trailing_years, lambda row: row[1]).values():
        yield from (
            (
                *row,
                1 + sum(round(other[2], 6) > round(row[2], 6) for other in rows),
                len(rows),
            )
            for row in rows
        )


def expected_rolling_split_reports(folder):
    cells = usable_cells(folder)
    for year in {
        int(month[:4]) for branch_cells in cells.values() for month in branch_cells
    }:
        back = compute_rollups(cells, (f"{year - 3}-01", f"{year - 1}-12"))
        if selected := winners(back):
            summary = summarize_selection(
                selected, back, compute_rollups(cells, (f"{year}-01", f"{year}-12"))
            )
            yield year, *summary[:2], selected[0], *summary[2:]


def expected_screen_parameter_sweep(folder):
    back, forward = compute_back_forward_rollups(folder)
    for top_n, *thresholds in product((10, 100, 25_000), (0, 1, 5), (0, 0.03, 0.3)):
        yield top_n, *thresholds, *summarize_selection(
            winners(back, *thresholds)[:top_n], back, forward
        )


def expected_decile_forward_returns(folder):
    back, forward = compute_back_forward_rollups(folder)
    ranked = rank_by_score({branch: rollup.cagr for branch, rollup in back.items()})
    deciles = group_by(
        ranked, lambda branch: 10 * ranked.index(branch) // len(ranked) + 1
    )
    return [
        (decile, *summarize_selection(branches, back, forward))
        for decile, branches in deciles.items()
    ]


def expected_best_branch_per_pair(folder):
    back, forward = compute_back_forward_rollups(folder)
    by_pair = group_by(
        filter(decoded, winners(back)),
        lambda branch: (decoded(branch).signal, decoded(branch).traded),
    )
    for pair, (best, *others) in by_pair.items():
        yield *pair, 1 + len(others), best, back[best].cagr, back[
            best
        ].calmar, forward.get(best, Rollup()).cagr


def expected_overfitting_trials(folder):
    back = {
        branch: rollup.returns
        for branch, rollup in compute_back_forward_rollups(folder)[0].items()
    }

    def compute_gross_returns(blocks):
        return {
            branch: compound_returns(
                r
                for n, r in enumerate(back[branch])
                if 8 * n // len(back[branch]) in blocks
            )
            for branch in back
        }

    for train_blocks in combinations(range(8), 4) if back else ():
        in_sample, out_of_sample = compute_gross_returns(
            train_blocks
        ), compute_gross_returns(set(range(8)) - set(train_blocks))
        best = rank_by_score(in_sample)[0]
        num_better = sum(
            round(other, 6) > round(out_of_sample[best], 6)
            for other in out_of_sample.values()
        )
        metrics = (
            in_sample[best],
            out_of_sample[best],
            len(back),
            num_better,
            2 * num_better >= len(back),
        )
        yield ",".join(map(str, train_blocks)), best, *metrics


def expected_winner_correlation(folder):
    back, _ = compute_back_forward_rollups(folder)
    for left, right in combinations(winners(back)[:100], 2):
        left_returns, right_returns = back[left].returns, back[right].returns
        has_variance = len(set(left_returns)) > 1 and len(set(right_returns)) > 1
        yield left, right, (
            correlation(left_returns, right_returns) if has_variance else None
        ), sum(max(pair) < 1 for pair in zip(left_returns, right_returns))


def expected_neighbor_robustness(folder):
    back, _ = compute_back_forward_rollups(folder)
    for branch, neighbors in find_neighbors(back).items():
        neighbor_cagrs = [back[neighbor].cagr for neighbor in neighbors]
        yield branch, back[branch].cagr, len(neighbor_cagrs), mean(neighbor_cagrs), min(
            neighbor_cagrs, default=None
        )


def expected_parameter_hill_climb(folder):
    back, _ = compute_back_forward_rollups(folder)
    neighbors = find_neighbors(back)
    scores = {branch: round(rollup.cagr, 6) for branch, rollup in back.items()}
    paths = [[branch] for branch in neighbors]
    for path in paths:
        while better_neighbors := {
            other: scores[other]
            for other in neighbors[path[-1]]
            if scores[other] > scores[path[-1]]
        }:
            path.append(rank_by_score(better_neighbors)[0])
    basin_sizes = Counter(path[-1] for path in paths)
    return [
        (path[0], path[-1], len(path) - 1, back[path[-1]].cagr, basin_sizes[path[-1]])
        for path in paths
    ]


def expected_metrics_rollup(folder):
    months_per_year = Counter(
        month[:4]
        for month in {
            month
            for branch_cells in usable_cells(folder).values()
            for month in branch_cells
        }
    )
    for branch, cells in usable_cells(folder).items():
        for year, months in group_by(cells, lambda month: month[:4]).items():
            metrics = compute_rollups({branch: cells}, (f"{year}-01", f"{year}-12"))[
                branch
            ][:4]
            yield branch, int(year), len(months), len(months) == months_per_year[
                year
            ], *metrics
