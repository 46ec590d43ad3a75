"""Tests for window scoring across window configurations and for walk-forward job output."""

import math
import random
from dataclasses import replace
from datetime import date, timedelta
from itertools import accumulate

import pytest

from rulescreen import schemas
from rulescreen.operators.daily import rule_months
from rulescreen.operators.walk import score_windows
from rulescreen.plans.walk_forward import walk_forward, walk_forward_averages
from rulescreen.settings import WalkForwardConfig
from tests.builders import day, make_df, read_lines, write_table

WALK = WalkForwardConfig(first_anchor=date(2024, 2, 1), last_anchor=date(2024, 6, 1))


def make_daily_return_rows(branch, day_offsets, factor_fn):
    return [(branch, day(offset), 1, 1, factor_fn()) for offset in day_offsets]


@pytest.mark.parametrize(
    ("mode", "back", "forward"),
    [
        ("exact", 1, 0),
        ("exact", 45, 29),
        ("snap_start", 20, 70),
        ("whole_months", 61, 30),
    ],
)
def test_merged_segment_scores_match_scores_from_daily_returns(
    spark, mode, back, forward
):
    rng = random.Random(5)
    offsets_by_branch = {
        "dense": range(-70, 260),
        "sparse": range(-3, 260, 37),
        "brief": range(88, 95),
    }
    rows = []
    for branch, day_offsets in offsets_by_branch.items():
        rows += make_daily_return_rows(
            branch, day_offsets, lambda: rng.uniform(0.9, 1.1)
        )
    config = replace(WALK, mode=mode, look_back_days=back, look_forward_days=forward)

    expected = {}
    for w in config.windows:
        bounds_by_side = {
            "back": (w.back_start, w.anchor - timedelta(1)),
            "forward": (w.anchor, w.forward_end),
        }
        for side, (start_date, end_date) in bounds_by_side.items():
            for branch in offsets_by_branch:
                factors = [
                    row[4]
                    for row in rows
                    if row[0] == branch and start_date <= row[1] <= end_date
                ]
                equity = [
                    math.prod(factors[:end]) for end in range(1, len(factors) + 1)
                ]
                if equity:
                    max_drawdown = max(
                        1 - value / peak
                        for value, peak in zip(equity, accumulate(equity, max))
                    )
                    expected[w.anchor, side, branch] = pytest.approx(
                        (len(equity), 100 * (equity[-1] - 1), 100 * max_drawdown)
                    )

    scores = score_windows(
        rule_months(make_df(spark, rows, schemas.DAILY_RETURNS_SCHEMA)), config
    ).collect()
    assert expected == {
        (row.anchor, side, row.branch): tuple(
            row[f"{side}_{metric}"] for metric in ("rows", "cum_return", "max_drawdown")
        )
        for row in scores
        for side in ("back", "forward")
        if row[f"{side}_rows"]
    }


def test_rerun_overwrites_only_its_own_anchors_even_with_empty_results(spark, tmp_path):
    rows = make_daily_return_rows(
        "early", range(70), lambda: 1.001
    ) + make_daily_return_rows("late", range(100, 200), lambda: 1.01)
    returns_path = write_table(
        tmp_path / "returns.parquet", rows, schemas.DAILY_RETURNS_SCHEMA
    )

    def run_and_read_anchor_months(config):
        walk_forward(spark, returns_path, str(tmp_path), config)
        return sorted(
            row.anchor.month
            for row in spark.read.parquet(str(tmp_path / "detail")).collect()
        )

    assert run_and_read_anchor_months(WALK) == [2, 3, 5, 6]
    assert run_and_read_anchor_months(
        replace(WALK, min_cagr=100, first_anchor=date(2024, 3, 1))
    ) == [2, 5, 6]
    assert run_and_read_anchor_months(replace(WALK, min_cagr=100)) == [5, 6]
    header, *summary_lines = read_lines(tmp_path / "summary")
    assert header == "period,avg_back_cagr,avg_forward_cagr"
    assert [line[:7] for line in summary_lines] == ["2024-05", "2024-06"]


def test_summary_includes_empty_anchors_when_enabled(spark, tmp_path):
    rows = make_daily_return_rows("late", range(100, 200), lambda: 1.01)
    returns_path = write_table(
        tmp_path / "returns.parquet", rows, schemas.DAILY_RETURNS_SCHEMA
    )
    summary_df = walk_forward(
        spark, returns_path, str(tmp_path), WALK, keep_empty_anchors=True
    ).summary
    assert [row.branches for row in summary_df.orderBy("period").collect()] == [
        0,
        0,
        0,
        1,
        1,
    ]
    assert read_lines(tmp_path / "summary")[1] == "2024-02,,"


def test_strict_mode_reports_skipped_anchors(spark, tmp_path):
    rows = [
        row
        for row in make_daily_return_rows("only", range(200), lambda: 1.01)
        if row[1].month != 3
    ]
    returns_path = write_table(
        tmp_path / "returns.parquet", rows, schemas.DAILY_RETURNS_SCHEMA
    )
    config = replace(
        WALK,
        mode="whole_months_strict",
        profile="linear",
        look_back_days=5,
        look_forward_days=5,
    )
    walk_forward_averages(spark, returns_path, str(tmp_path), config)

    def read_anchor_months(table_name):
        return sorted(
            row.anchor.month
            for row in spark.read.parquet(str(tmp_path / table_name)).collect()
        )

    assert read_anchor_months("skipped_anchors") == [3, 4]
    assert read_anchor_months("averages") == read_anchor_months("summary") == [2, 5, 6]
