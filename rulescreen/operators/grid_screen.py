"""Compute back/forward metrics for a grid's rules directly from prices.

Whether a rule covers every back-window month depends only on the calendars of its two tickers, so incomplete pairs
are never evaluated. All other rules are scored month by month, exactly as if their monthly metrics had been stored first.
"""

from collections.abc import Iterable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rulescreen.functions.dates import month_label, is_in_date_range
from rulescreen.functions.matrices import matrix_to_nullable_list_array
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators.calendars import PAIR_KEYS, common_months, trading_months
from rulescreen.operators.evaluation import Evaluation, RuleSet, evaluate_rsi
from rulescreen.operators.split import roll_up_sides, window_conditions, window_months
from rulescreen.operators.streaks import PREVIOUS_EXTREMES
from rulescreen.session import materialize
from rulescreen.settings import SIDES, SplitConfig

_SIDE_FIELDS = {"returns": pa.list_(pa.float64()), "share": pa.float64()}
_RULE_SIDES_SCHEMA = pa.schema(
    {"branch": pa.string()}
    | {
        f"{side}_{name}": data_type
        for side in SIDES
        for name, data_type in _SIDE_FIELDS.items()
    }
)


def grid_split_metrics(
    series: DataFrame, closes: DataFrame, split: SplitConfig
) -> DataFrame:
    """Compute ``split_metrics`` for every rule of the given RSI grid series."""
    shared_months = common_months(
        series.select(*PAIR_KEYS).distinct(), trading_months(closes)
    )
    pair_months = materialize(
        shared_months.select("*", *aliased_exprs(month_year=month_label("month_start")))
    )
    required_month_counts = {
        side: str(len(months))
        for side, months in window_months(pair_months, split).items()
    }
    complete_series = series.join(
        _complete_pairs(pair_months, split, required_month_counts["back"]),
        list(PAIR_KEYS),
    )
    rule_set = RuleSet.of_grid(complete_series, since="lead_in")

    date_ranges = split.day_spans
    closes = closes.where(
        F.col("trade_date") <= max(end_date for _, end_date in date_ranges.values())
    )
    in_any_window = " OR ".join(
        is_in_date_range("trade_date", *date_range)
        for date_range in date_ranges.values()
    )
    return roll_up_sides(
        _aggregate_rule_sides(
            evaluate_rsi(rule_set, closes).where(in_any_window), split
        ),
        required_month_counts,
    )


def _aggregate_rule_sides(evaluation: Evaluation, split: SplitConfig) -> DataFrame:
    """Compute the monthly gross returns and mean share of days in the market for each rule and side.

    Each cogroup is one series, with days bounded by the calendar and rules by the grid. The inputs are co-partitioned.
    """
    date_ranges = [split.day_spans[side] for side in SIDES]

    def aggregate_series(days: pa.Table, rules: pa.Table) -> pa.Table:
        return (
            _compound_monthly_returns(days.sort_by("trade_date"), rules, date_ranges)
            if days.num_rows
            else _RULE_SIDES_SCHEMA.empty_table()
        )

    rules = evaluation.rule_set.series.select(
        *aliased_exprs(of_series="series_id"), F.inline("members")
    )
    cogrouped = (
        evaluation.outcomes().groupBy("series_id").cogroup(rules.groupBy("of_series"))
    )
    return cogrouped.applyInArrow(
        aggregate_series, from_arrow_schema(_RULE_SIDES_SCHEMA)
    )


def _compound_monthly_returns(
    days: pa.Table, rules: pa.Table, date_ranges: Iterable[tuple[date, date]]
) -> pa.Table:
    """Compound each month's factors in date order, as ``tally`` does, so results match stored returns bit for bit."""
    factors = _daily_factors(days, rules)
    trade_months = days["trade_date"].to_numpy().astype("datetime64[M]")
    months, month_offsets, day_counts = np.unique(
        trade_months, return_index=True, return_counts=True
    )
    in_market_shares = (
        np.add.reduceat(factors != 1, month_offsets, axis=1, dtype=np.int64)
        / day_counts
    )
    returns = np.multiply.reduceat(
        np.where(np.isnan(factors), 1.0, factors), month_offsets, axis=1
    )
    columns = [rules["branch"]]
    for start_date, end_date in date_ranges:
        in_window = (months >= np.datetime64(start_date, "M")) & (
            months <= np.datetime64(end_date, "M")
        )
        columns += [
            matrix_to_nullable_list_array(
                returns[:, in_window], np.isnan(returns[:, in_window])
            ),
            in_market_shares[:, in_window].sum(1) / max(in_window.sum(), 1),
        ]
    return pa.table(columns, schema=_RULE_SIDES_SCHEMA)


def _daily_factors(days: pa.Table, rules: pa.Table) -> np.ndarray:
    """Return a factor matrix of shape (rules, days). Nulls become NaN, which never triggers a rule."""
    held, in_cash, lowest, highest = (
        days[name].to_numpy() for name in ("held", "in_cash", *PREVIOUS_EXTREMES)
    )
    directions, thresholds = (
        rules[name].to_numpy()[:, None] for name in ("direction", "threshold")
    )
    return np.where(
        np.where(directions == ">", lowest > thresholds, highest < thresholds),
        held,
        in_cash,
    )


def _complete_pairs(
    pair_months: DataFrame, split: SplitConfig, back_month_count: str
) -> DataFrame:
    """Return the ticker pairs that share a trading day in every back-window month.

    ``lead_in`` is their last common month before both windows. Grid rules look back one common day, so no earlier
    history is needed.
    """
    start_date = min(start for start, _ in split.day_spans.values())
    coverage_aggs = aliased_exprs(
        months=f"count_if({window_conditions(split)['back']})",
        lead_in=f"max(month_start) FILTER (WHERE month_start < DATE'{start_date}')",
    )
    return (
        pair_months.groupBy(*PAIR_KEYS)
        .agg(*coverage_aggs)
        .where(f"months = {back_month_count} AND months > 0")
    )
