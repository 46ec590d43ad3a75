"""The rule grid: every combination of indicator period, signal ticker, threshold, direction and traded ticker."""

import itertools
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.branch_ids import BRANCH_FIELDS, encode_branch_id
from rulescreen.functions.sql import typed_literal, aliased_exprs, struct_of
from rulescreen.operators.branches import IS_RSI_RULE
from rulescreen.operators.keyed import tiled_cross_join
from rulescreen.operators.ranking import first_rows
from rulescreen.operators.tickers import list_entries
from rulescreen.session import materialize
from rulescreen.settings import GRID_DAYS, GRID_DIRECTIONS, GRID_THRESHOLDS, RSI_PERIODS

RULES_PER_SERIES = len(GRID_THRESHOLDS) * len(GRID_DIRECTIONS)

_VARIANTS = typed_literal(
    [
        {"variant_no": variant_no, "threshold": threshold, "direction": direction}
        for variant_no, (threshold, direction) in enumerate(
            itertools.product(GRID_THRESHOLDS, GRID_DIRECTIONS)
        )
    ],
    "array<struct<variant_no int, threshold double, direction string>>",
)
_GENERATION_ORDER = (
    "indicator_line",
    "signal_line",
    "period",
    "variant_no",
    "traded_line",
)


def period_ranges(spec: DataFrame) -> DataFrame:
    """Return the last period range and first line number per lowercased indicator, ignoring incomplete lines."""
    return (
        spec.dropna()
        .groupBy(*aliased_exprs(indicator="lower(indicator_name)"))
        .agg(
            *aliased_exprs(
                indicator_line="min(line_no)",
                period_begin="max_by(period_begin, line_no)",
                period_end="max_by(period_end, line_no)",
            )
        )
    )


def rsi_periods(spec: DataFrame) -> list[int]:
    """Return the supported RSI periods within the spec's range."""
    rsi_range = period_ranges(spec).where("indicator = 'rsi'").first()
    return [
        period
        for period in RSI_PERIODS
        if rsi_range and rsi_range.period_begin <= period <= rsi_range.period_end
    ]


def explode_variants() -> Column:
    """Return a generator column of the grid's ``threshold`` and ``direction`` combinations, numbered by ``variant_no``."""
    return F.expr(f"inline({_VARIANTS})")


def grid_members() -> str:
    """Build SQL for a series' grid rules as an array of ``branch``, ``direction`` and ``threshold`` structs."""
    fields = {"direction": "v.direction", "threshold": "v.threshold"}
    return f"transform({_VARIANTS}, v -> {struct_of({'branch': encode_branch_id(**fields), **fields})})"


def with_variants(series: DataFrame) -> DataFrame:
    """Explode each series into its grid rules, adding ``threshold``, ``direction`` and the ``branch`` id."""
    return series.select("*", explode_variants()).select(
        "*", *aliased_exprs(branch=encode_branch_id())
    )


def grid_rules(series: DataFrame) -> DataFrame:
    """Return the branch id and the seven rule fields for every grid rule of the given series."""
    return with_variants(series).select("branch", *BRANCH_FIELDS)


@dataclass(frozen=True)
class Grid:
    """The grid's three configurable dimensions, each with source line numbers for ordering."""

    periods: DataFrame
    signals: DataFrame
    traded: DataFrame

    @classmethod
    def from_lists(
        cls,
        signal_lines: DataFrame,
        traded_lines: DataFrame,
        spec: DataFrame,
        tickers_with_data: DataFrame,
    ) -> "Grid":
        """Build a grid from the list entries that exactly match a ticker in ``tickers_with_data``."""

        def build_ticker_dimension(lines: DataFrame, *column_names: str) -> DataFrame:
            return (
                list_entries(lines)
                .join(tickers_with_data, "ticker", "left_semi")
                .toDF(*column_names)
            )

        periods = (
            period_ranges(spec)
            .where("period_begin <= period_end")
            .select(
                "indicator",
                "indicator_line",
                *aliased_exprs(period="explode(sequence(period_begin, period_end))"),
            )
        )
        signals = build_ticker_dimension(
            signal_lines, "indicator_ticker", "signal_line"
        )
        return cls(
            periods,
            signals,
            build_ticker_dimension(traded_lines, "trading_ticker", "traded_line"),
        )

    def rsi_only(self) -> "Grid":
        """Restrict the grid to the RSI rules that can be computed from prices."""
        return replace(self, periods=self.periods.where(IS_RSI_RULE))

    def series(self) -> DataFrame:
        """Return one row per indicator series and traded ticker, without thresholds and directions."""
        combinations = tiled_cross_join(
            self.signals, tiled_cross_join(self.traded, self.periods)
        )
        return combinations.select("*", *aliased_exprs(days=str(GRID_DAYS)))

    def first_branches(self, count: int) -> DataFrame:
        """Return the first ``count`` rules in generation order, which is input list order rather than alphabetical.

        Each dimension is limited to the values those rules need, so long lists do not enlarge the cross joins.
        """
        traded = materialize(self.traded.orderBy("traded_line").limit(count))
        variants_needed = math.ceil(count / max(traded.count(), 1))
        series_needed = math.ceil(variants_needed / RULES_PER_SERIES)
        periods = materialize(
            self.periods.orderBy("indicator_line", "period").limit(series_needed)
        )
        first_indicator = (
            periods.groupBy("indicator_line").count().orderBy("indicator_line").first()
        )
        signals_needed = (
            math.ceil(series_needed / first_indicator["count"])
            if first_indicator
            else 0
        )
        signal_periods = tiled_cross_join(
            self.signals.orderBy("signal_line").limit(signals_needed), periods
        )
        first_variants = (
            signal_periods.select("*", explode_variants())
            .orderBy(*_GENERATION_ORDER[:-1])
            .limit(variants_needed)
        )
        rules = tiled_cross_join(first_variants, traded).select(
            "*", *aliased_exprs(days=str(GRID_DAYS))
        )
        ranked_rules = first_rows(rules, _GENERATION_ORDER, count, "grid_position")
        return ranked_rules.select(
            "grid_position", *aliased_exprs(branch=encode_branch_id())
        )
