"""Configuration and presets for the rule grid, back/forward splits and walk-forward analysis."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from rulescreen.functions.dates import month_end, month_starts
from rulescreen.functions.metrics import PROFILES

RSI_PERIODS = range(2, 201)

# Fixed grid dimensions, in generation order.
GRID_THRESHOLDS = (*range(1, 30), *range(75, 100))
GRID_DIRECTIONS = ("<", ">")
GRID_DAYS = 1

SIDES = ("back", "forward")
WINDOW_MODES = ("exact", "snap_start", "whole_months", "whole_months_strict")


@dataclass(frozen=True)
class SplitConfig:
    """Back and forward windows in whole months (``yyyy-MM``, inclusive), with the rule selection criteria.

    ``min_cagr`` is a percentage and ``min_days_in_market`` is a fraction of days.
    """

    back_start: str = "2010-02"
    back_end: str = "2015-12"
    forward_start: str = "2015-01"
    forward_end: str = "2018-06"
    top_n: int = 25_000
    min_cagr: float = 1.0
    min_days_in_market: float = 0.03

    def __post_init__(self) -> None:
        for side, bounds in self.windows.items():
            if not all(
                re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month) for month in bounds
            ):
                raise ValueError(
                    f"The {side} window needs months written as yyyy-MM, not {bounds}."
                )
            if bounds[0] > bounds[1]:
                raise ValueError(f"The {side} window ends before it starts.")
        if self.top_n < 1:
            raise ValueError("top_n must be at least 1.")

    @property
    def windows(self) -> dict[str, tuple[str, str]]:
        """The start and end month of each window, keyed by side."""
        return {
            "back": (self.back_start, self.back_end),
            "forward": (self.forward_start, self.forward_end),
        }

    @property
    def day_spans(self) -> dict[str, tuple[date, date]]:
        """The inclusive date range of each window, keyed by side."""
        return {
            side: (
                date.fromisoformat(f"{start_month}-01"),
                month_end(date.fromisoformat(f"{end_month}-01")),
            )
            for side, (start_month, end_month) in self.windows.items()
        }

    @property
    def overlaps(self) -> bool:
        """Whether the back (selection) and forward (evaluation) windows overlap."""
        return (
            self.forward_start <= self.back_end and self.back_start <= self.forward_end
        )


@dataclass(frozen=True)
class AnchorWindows:
    """Window bounds for one anchor. The back window ends the day before it; the forward window starts on it."""

    anchor: date
    back_start: date
    forward_end: date


@dataclass(frozen=True)
class WalkForwardConfig:
    """Walk-forward config: at each month start (*anchor*), select rules on past data and evaluate them out of sample.

    ``mode`` controls window alignment:

    - ``exact`` uses both lengths as given and only considers rules with a row in the month before the anchor.
    - ``snap_start`` truncates the back window's start to the first day of its month.
    - ``whole_months`` also extends the forward window's end to the last day of its month.
    - ``whole_months_strict`` also skips an anchor unless the store has every month of its windows, and
      treats a null factor as a day in cash.

    ``profile`` selects the metric formulas in ``rulescreen.functions.metrics``; ``min_cagr`` uses that profile's units.
    """

    mode: str = "snap_start"
    profile: str = "geometric"
    look_back_days: int = 90
    look_forward_days: int = 30
    top_n: int = 100
    min_cagr: float = 10.0
    first_anchor: date = date(2000, 1, 1)
    last_anchor: date = date(2023, 12, 1)

    def __post_init__(self) -> None:
        if self.mode not in WINDOW_MODES:
            raise ValueError(f"mode must be one of {', '.join(WINDOW_MODES)}.")
        if self.profile not in PROFILES:
            raise ValueError(f"profile must be one of {', '.join(PROFILES)}.")
        if self.look_back_days < 1 or self.look_forward_days < 0 or self.top_n < 1:
            raise ValueError(
                "look_back_days and top_n must be positive, look_forward_days at least 0."
            )
        if not self.anchors:
            raise ValueError(
                "There is no month start between first_anchor and last_anchor."
            )

    @property
    def anchors(self) -> list[date]:
        """The month start dates from ``first_anchor`` to ``last_anchor``, inclusive."""
        return [
            day
            for day in month_starts(self.first_anchor, self.last_anchor)
            if day >= self.first_anchor
        ]

    @property
    def windows(self) -> list[AnchorWindows]:
        """The window bounds for each anchor, in chronological order."""
        return [self._windows_at(anchor) for anchor in self.anchors]

    @property
    def span(self) -> tuple[date, date]:
        """The inclusive date range read by the walk-forward. It always includes the month before each anchor."""
        first = self._windows_at(self.anchors[0])
        last = self._windows_at(self.anchors[-1])
        return (
            min(first.back_start, (first.anchor - timedelta(1)).replace(day=1)),
            last.forward_end,
        )

    @property
    def active_only(self) -> bool:
        """Whether candidates must have a row in the month before the anchor."""
        return self.mode == "exact"

    @property
    def strict(self) -> bool:
        """Whether an anchor requires data for every month of its windows, and null factors are treated as 1."""
        return self.mode == "whole_months_strict"

    def _windows_at(self, anchor: date) -> AnchorWindows:
        back_start = anchor - timedelta(self.look_back_days)
        forward_end = anchor + timedelta(self.look_forward_days)
        if self.mode != "exact":
            back_start = back_start.replace(day=1)
        if self.mode in ("whole_months", "whole_months_strict"):
            forward_end = month_end(forward_end)
        return AnchorWindows(anchor, back_start, forward_end)


CAGR_SPLIT = SplitConfig()
GROSS_SPLIT = SplitConfig("2010-02", "2010-12", "2011-01", "2011-03", top_n=100)

GEOMETRIC_WALK = WalkForwardConfig()
WHOLE_MONTHS_WALK = WalkForwardConfig("whole_months", "geometric_rows")
STRICT_LINEAR_WALK = WalkForwardConfig(
    "whole_months_strict",
    "linear",
    1080,
    1080,
    top_n=5000,
    min_cagr=5.0,
    first_anchor=date(2006, 2, 1),
)
SINGLE_ANCHOR_WALK = WalkForwardConfig(
    "exact",
    "linear",
    3650,
    3650,
    top_n=5000,
    min_cagr=5.0,
    first_anchor=date(2019, 1, 1),
    last_anchor=date(2019, 1, 1),
)
ROLLING_WALKS = (GEOMETRIC_WALK, WHOLE_MONTHS_WALK, STRICT_LINEAR_WALK)
