"""Tallies: fixed-size, mergeable aggregates of a factor series, from which all metrics are derived.

*Equity* is the cumulative product of the non-null factors. A tally contains a subset of these fields:

- ``periods``, ``valued``, ``active``: counts of all factors, non-null factors, and factors other than exactly 1.
- ``gross``: the final equity, or 1 if there is none.
- ``high``, ``low``: the maximum and minimum equity, excluding the initial value of 1.
- ``drawdown``: the maximum relative decline in equity from its running peak.
- ``first_date``, ``last_date``: the start and end dates of the series.

Tallies of consecutive segments merge into the tally of the full series, so each day is compounded only once,
regardless of how many overlapping windows contain it.
"""

from collections.abc import Sequence

from rulescreen.functions.sql import struct_of

_INITIAL_STATE = {
    "periods": "0",
    "valued": "0",
    "active": "0",
    "gross": "1D",
    "high": "double(NULL)",
    "low": "double(NULL)",
    "drawdown": "double(NULL)",
    "first_date": "date(NULL)",
    "last_date": "date(NULL)",
}

# Update tally `a` with the next factor `f`.
_UPDATE_EXPRS = {
    "gross": "a.gross * f",
    "high": "greatest(a.high, a.gross * f)",
    "low": "least(a.low, a.gross * f)",
    "drawdown": "greatest(a.drawdown, 1 - try_divide(a.gross * f, greatest(a.high, a.gross * f)))",
}

# Merge tally `a` with the next tally `b`. The maximum drawdown either lies within one segment or runs from the
# peak of `a` to the trough of `b`.
_MERGE_EXPRS = {
    "periods": "a.periods + b.periods",
    "valued": "a.valued + b.valued",
    "active": "a.active + b.active",
    "gross": "a.gross * b.gross",
    "high": "greatest(a.high, a.gross * b.high)",
    "low": "least(a.low, a.gross * b.low)",
    "drawdown": (
        "greatest(a.drawdown, if(a.gross > 0, b.drawdown, NULL), 1 - try_divide(a.gross * b.low, a.high))"
    ),
    "first_date": "coalesce(a.first_date, b.first_date)",
    "last_date": "b.last_date",
}


def resolve_required_fields(requested: Sequence[str]) -> list[str]:
    """Return the ``requested`` fields plus those required to compute and merge them."""
    required = {
        "gross",
        *requested,
        *(("high", "low") if "drawdown" in requested else ()),
    }
    return [field for field in _INITIAL_STATE if field in required]


def tally(factors: str, fields: Sequence[str], dates: str | None = None) -> str:
    """Aggregate a chronological array of factors into a tally. ``dates`` is only required for the two date fields."""
    state_fields = [field for field in fields if field in _UPDATE_EXPRS]
    # Once equity is initialized, a day in cash (factor 1) leaves the state unchanged.
    skip_condition = (
        "f IS NULL OR (f = 1 AND a.low IS NOT NULL)"
        if "low" in fields
        else "f IS NULL OR f = 1"
    )
    result = {
        "periods": f"size({factors})",
        "valued": f"size(array_compact({factors}))",
        "active": f"size(array_remove({factors}, 1D))",
        "first_date": f"array_min({dates})",
        "last_date": f"array_max({dates})",
        **{field: f"a.{field}" for field in state_fields},
    }
    return (
        f"aggregate({factors}, {_build_struct(_INITIAL_STATE, state_fields)}, "
        f"(a, f) -> if({skip_condition}, a, {_build_struct(_UPDATE_EXPRS, state_fields)}), a -> {_build_struct(result, fields)})"
    )


def merge_tallies(tallies: str, fields: Sequence[str]) -> str:
    """Merge a chronological array of tallies, skipping nulls. Assumes non-negative factors."""
    return f"aggregate({tallies}, {_build_struct(_INITIAL_STATE, fields)}, (a, b) -> if(b IS NULL, a, {_build_struct(_MERGE_EXPRS, fields)}))"


def _build_struct(expressions: dict[str, str], fields: Sequence[str]) -> str:
    return struct_of({field: expressions[field] for field in fields})
