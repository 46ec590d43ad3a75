"""Performance metrics computed from a tally (see ``compounding``).

Reports use the same metric names, such as ``cagr``, for different formulas and units, so each set of formulas is
a named *profile*. RoMaD is return over maximum drawdown.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from rulescreen.functions.compounding import resolve_required_fields
from rulescreen.functions.numeric import INFINITY, null_if_nan, ratio

TRADING_DAYS_PER_YEAR = 252
CALENDAR_DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class MetricProfile:
    """SQL templates by metric name. ``{t}`` is the tally and ``{window_days}`` the window length in calendar days."""

    formulas: Mapping[str, str]

    @property
    def fields(self) -> list[str]:
        """The tally fields required by these formulas."""
        return resolve_required_fields(
            re.findall(r"\{t}\.(\w+)", " ".join(self.formulas.values()))
        )

    def metrics(
        self, tally: str, window_days: str = "NULL", prefix: str = ""
    ) -> dict[str, str]:
        """Return the metric expressions for the ``tally`` struct, keyed by prefixed metric name."""
        return {
            prefix + name: template.format(t=tally, window_days=window_days)
            for name, template in self.formulas.items()
        }


def _annualized_return(days_per_year: float, elapsed_days: str) -> str:
    return null_if_nan(
        f"pow({{t}}.gross, try_divide({days_per_year}D, {elapsed_days})) - 1"
    )


_TOTAL_RETURN = null_if_nan("{t}.gross - 1")
_TOTAL_RETURN_PERCENT = f"(100 * {_TOTAL_RETURN})"
_COMPOUND_CAGR = f"(100 * {_annualized_return(TRADING_DAYS_PER_YEAR, '{t}.periods')})"
_ANNUAL_RETURN_PERCENT = f"try_divide({_TOTAL_RETURN_PERCENT}, {{t}}.periods / 12)"
_FRACTION_IN_MARKET = "try_divide({t}.active, {t}.periods)"


def _build_geometric_profile(romad_days: str) -> MetricProfile:
    """Build a profile of compounded percentage metrics, with RoMaD annualized from a period of ``romad_days``."""
    romad = ratio(_COMPOUND_CAGR, "100 * {t}.drawdown")
    return MetricProfile(
        {
            "cum_return": _TOTAL_RETURN_PERCENT,
            "cagr": _COMPOUND_CAGR,
            "max_drawdown": "100 * {t}.drawdown",
            "romad": f"{romad} * sqrt(try_divide({TRADING_DAYS_PER_YEAR}, {romad_days}))",
        }
    )


# Profiles available for scoring walk-forward windows of daily factors.
PROFILES = {
    "geometric": _build_geometric_profile("{window_days}"),
    "geometric_rows": _build_geometric_profile("{t}.periods"),
    # Percentages, annualized linearly over non-null days. `max_drawdown` is the minimum equity level, not a decline.
    "linear": MetricProfile(
        {
            "cum_return": f"if({{t}}.valued > 0, {_TOTAL_RETURN_PERCENT}, NULL)",
            "cagr": f"try_divide({_TOTAL_RETURN_PERCENT} * {TRADING_DAYS_PER_YEAR}, {{t}}.valued)",
            "max_drawdown": "100 * {t}.low",
            "romad": ratio(_TOTAL_RETURN_PERCENT, "{t}.low"),
        }
    ),
    # Fractions instead of percentages, compounded over the calendar days between the first and last rows.
    "calendar": MetricProfile(
        {
            "cum_return": _TOTAL_RETURN,
            "cagr": _annualized_return(
                CALENDAR_DAYS_PER_YEAR, "datediff({t}.last_date, {t}.first_date)"
            ),
            "max_drawdown": "0 - {t}.drawdown",
            "romad": ratio(_TOTAL_RETURN, "{t}.drawdown"),
        }
    ),
}

# Not used for selection, so only computed on request. A day counts as in the market unless its factor is exactly 1.
IN_MARKET_PROFILE = MetricProfile(
    {"percent_days_in_market": f"100 * {_FRACTION_IN_MARKET}"}
)

# Metrics for one month of daily factors. Calmar divides a percentage by a fraction and is infinite at zero drawdown.
MONTHLY_PROFILE = MetricProfile(
    {
        "cagr": _COMPOUND_CAGR,
        "days_in_market": _FRACTION_IN_MARKET,
        "calmar": null_if_nan(
            f"if({{t}}.drawdown = 0, {INFINITY}, {_COMPOUND_CAGR} / {{t}}.drawdown)"
        ),
        "gross_return": null_if_nan("{t}.gross"),
    }
)

# Metrics for a series of monthly gross returns. Calmar divides by the maximum loss of initial capital, floored at 1%.
ROLLUP_PROFILE = MetricProfile(
    {
        "cagr": _ANNUAL_RETURN_PERCENT,
        "calmar": f"{_ANNUAL_RETURN_PERCENT} / greatest(100 * (1 - {{t}}.low), 1)",
        "gross_return_percent": _TOTAL_RETURN_PERCENT,
    }
)
