"""Shared helpers for the reference implementations."""

import math
import operator
import re
from collections import defaultdict, namedtuple
from functools import cache
from itertools import accumulate

import pyarrow.parquet as pq

WHITESPACE = " \t\n\r\v\f"
Rule = namedtuple("Rule", "indicator period signal direction threshold days traded")


@cache
def table(folder, name):
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    row_type = namedtuple("Row", arrow_table.column_names)
    return [row_type(**row) for row in arrow_table.to_pylist()]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def finite(value):
    return value is not None and math.isfinite(value)


def mean(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def safe_divide(numerator, denominator):
    if numerator is None or denominator is None or numerator == denominator == 0:
        return None
    return (
        numerator / denominator if denominator else math.copysign(math.inf, numerator)
    )


def compute_equity_curve(factors):
    return list(
        accumulate((factor for factor in factors if factor is not None), operator.mul)
    )


def compound_returns(factors):
    return math.prod((factor for factor in factors if factor is not None), start=1.0)


def compute_max_drawdown(factors):
    curve = compute_equity_curve(factors)
    return max(
        (
            1 - equity / peak
            for equity, peak in zip(curve, accumulate(curve, max))
            if peak
        ),
        default=None,
    )


def compute_monthly_metrics(factors):
    factors = [1.0 if factor == math.inf else factor for factor in factors]
    cagr = 100 * (compound_returns(factors) ** (252 / len(factors)) - 1)
    max_drawdown = compute_max_drawdown(factors)
    return (
        cagr,
        mean(factor != 1 for factor in factors),
        math.inf if max_drawdown == 0 else safe_divide(cagr, max_drawdown),
        compound_returns(factors),
    )


def decoded(branch):
    fields = re.fullmatch(
        r"([^-]+)-(\d{1,9})-([^-]+)-([^-]+)-(\d+(?:\.\d+)?)-(\d{1,9})-([^-]+)",
        branch,
        re.ASCII,
    )
    if not fields or not int(fields[6]):
        return None
    return Rule(
        fields[1],
        int(fields[2]),
        fields[3],
        fields[4],
        float(fields[5]),
        int(fields[6]),
        fields[7],
    )


def rank_by_score(scores):
    return sorted(
        scores,
        key=lambda branch: (
            scores[branch] is None,
            -round(scores[branch] or 0, 6),
            branch,
        ),
    )
