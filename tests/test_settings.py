"""Tests for window bounds, the refresh cutoff and parameter validation."""

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from rulescreen.settings import (
    CAGR_SPLIT,
    GEOMETRIC_WALK,
    GROSS_SPLIT,
    STRICT_LINEAR_WALK,
    WINDOW_MODES,
    SplitConfig,
    WalkForwardConfig,
)


@pytest.mark.parametrize(
    ("mode", "back_start", "forward_end"),
    [
        ("exact", date(2018, 11, 3), date(2019, 3, 3)),
        ("snap_start", date(2018, 11, 1), date(2019, 3, 3)),
        ("whole_months", date(2018, 11, 1), date(2019, 3, 31)),
        ("whole_months_strict", date(2018, 11, 1), date(2019, 3, 31)),
    ],
)
def test_window_bounds_for_each_mode(mode, back_start, forward_end):
    (windows,) = WalkForwardConfig(
        mode, first_anchor=date(2019, 1, 2), last_anchor=date(2019, 2, 28)
    ).windows
    assert (windows.back_start, windows.anchor, windows.forward_end) == (
        back_start,
        date(2019, 2, 1),
        forward_end,
    )


def test_presets_have_expected_anchor_counts():
    assert (len(GEOMETRIC_WALK.anchors), len(STRICT_LINEAR_WALK.anchors)) == (288, 215)


@given(st.sampled_from(WINDOW_MODES), st.integers(1, 4000), st.integers(0, 4000))
def test_span_covers_all_windows(mode, back_days, forward_days):
    config = WalkForwardConfig(
        mode,
        look_back_days=back_days,
        look_forward_days=forward_days,
        first_anchor=date(2022, 1, 1),
    )
    span_start, span_end = config.span
    assert all(
        span_start <= w.back_start < w.anchor <= w.forward_end <= span_end
        for w in config.windows
    )


def test_overlap_is_detected():
    assert CAGR_SPLIT.overlaps
    assert not GROSS_SPLIT.overlaps


@pytest.mark.parametrize(
    ("preset", "change"),
    [
        (SplitConfig(), {"back_start": "2010-2"}),
        (SplitConfig(), {"forward_end": "2014-12"}),
        (SplitConfig(), {"top_n": 0}),
        (WalkForwardConfig(), {"mode": "weekly"}),
        (WalkForwardConfig(), {"profile": "sharpe"}),
        (WalkForwardConfig(), {"look_back_days": 0}),
        (WalkForwardConfig(), {"first_anchor": date(2023, 12, 2)}),
    ],
)
def test_rejects_invalid_parameters(preset, change):
    with pytest.raises(ValueError):
        replace(preset, **change)
