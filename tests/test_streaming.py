"""Tests for streaming jobs across restarts and late-arriving corrections."""

import random
from datetime import date
from itertools import pairwise

import pytest

from rulescreen import schemas
from rulescreen.operators import rsi
from rulescreen.settings import WalkForwardConfig
from rulescreen.streaming import prices, returns
from rulescreen.streaming.feed import FeedConfig
from tests.builders import (
    make_bar_line,
    day,
    make_random_walk,
    write_lines,
    write_table,
)
from tests.plain_loops.common import decoded
from tests.plain_loops.rules import evaluate_rsi_rules


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new file in the landing directory. Each file is one micro-batch."""
    landing_dir = tmp_path / "landing"

    def write_batch(rows, schema):
        write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", rows, schema
        )
        return FeedConfig(str(landing_dir), files_per_batch=1)

    return write_batch


def test_latest_rsi_applies_late_records_and_ignores_stale_records(
    spark, land, tmp_path
):
    lines = [
        make_bar_line(10 + index, "AAA", day(index), close)
        for index, close in enumerate([10.0, 11.0, 10.0, 12.0])
    ]
    prices.stream_latest_rsi(
        spark, land([lines[0], lines[3]], schemas.BAR_LINES_SCHEMA), str(tmp_path)
    )
    late_lines = [
        lines[1],
        lines[2],
        make_bar_line(1, "aaa", day(3), 99.0),
        make_bar_line(99, "AAA", day(3), None),
    ]
    latest_rsi_df = prices.stream_latest_rsi(
        spark, land(late_lines, schemas.BAR_LINES_SCHEMA), str(tmp_path)
    )
    assert sorted(latest_rsi_df.where("period IN (2, 3, 5)").collect()) == [
        ("AAA", 2, day(3), 4, 81.8),
        ("AAA", 3, day(3), 4, 78.6),
        ("AAA", 5, day(3), 4, None),
    ]


def test_alerts_match_reference_after_new_late_and_stale_records(spark, land, tmp_path):
    branch_ids = ["rsi-2-AAA->-50-1-BBB", "rsi-3-BBB-<-60-3-AAA"]
    closes = {
        ticker: dict(zip(map(day, range(130)), make_random_walk(130, ticker)))
        for ticker in ("AAA", "BBB")
    }
    lines = [
        make_bar_line(10, ticker, trade_date, closes[ticker][trade_date])
        for trade_date in closes["AAA"]
        for ticker in closes
    ]
    late_lines = random.Random(0).sample(lines[190:230], 10)
    land(
        [line for line in lines[:240] if line not in late_lines],
        schemas.BAR_LINES_SCHEMA,
    )
    feed = land(
        [*lines[240:], *late_lines, make_bar_line(9, "AAA", day(5), 1.0)],
        schemas.BAR_LINES_SCHEMA,
    )
    alerts_df = prices.stream_signal_changes(
        spark, feed, write_lines(tmp_path / "branches.txt", *branch_ids), str(tmp_path)
    )
    expected = [
        (
            branch,
            result.date,
            "enter" if met else "exit",
            closes[branch[-3:]][result.date],
        )
        for branch, daily_results in evaluate_rsi_rules(
            {branch: decoded(branch) for branch in branch_ids}, closes
        ).items()
        for result, (prev_met, met) in zip(
            daily_results, pairwise([0, *(result.met for result in daily_results)])
        )
        if met != prev_met
    ]
    assert sorted(alerts_df.collect()) == sorted(expected)


def test_correction_retracts_invalidated_alerts(spark, land, tmp_path):
    branch_list_path = write_lines(
        tmp_path / "branches.txt", "rsi-2-AAA->-75-1-AAA", "rsi-2-BBB->-75-1-BBB"
    )

    def process_batch(*lines):
        alerts_df = prices.stream_signal_changes(
            spark,
            land(lines, schemas.BAR_LINES_SCHEMA),
            branch_list_path,
            str(tmp_path),
        )
        return sorted(alerts_df.collect())

    rising_bars = [
        make_bar_line(index, ticker, day(index), 10.0 + index)
        for ticker in ("AAA", "BBB")
        for index in (0, 1)
    ]
    assert len(process_batch(*rising_bars)) == 2
    assert process_batch(make_bar_line(9, "AAA", day(1), 9.0)) == [
        ("rsi-2-BBB->-75-1-BBB", day(1), "enter", 11)
    ]


def test_restatements_replace_or_remove_anchor_leaders(spark, land, tmp_path):
    config = WalkForwardConfig(
        look_back_days=5,
        top_n=1,
        first_anchor=date(2024, 2, 1),
        last_anchor=date(2024, 4, 1),
    )

    def process_batch(*rows):
        leaders_df = returns.stream_anchor_leaders(
            spark, land(rows, schemas.DAILY_RETURNS_SCHEMA), str(tmp_path), config
        )
        return {row.anchor.month: row.branch for row in leaders_df.collect()}

    initial_rows = [
        ("a", day(0), 1, 1, 1.1),
        ("b", day(0), 1, 1, 1.1),
        ("a", day(40), 1, 1, 1.1),
        ("a", day(70), 1, 1, 1.1),
    ]
    assert process_batch(*initial_rows) == {2: "a", 3: "a", 4: "a"}
    assert process_batch(("a", day(0), 2, 1, 0.9), ("a", day(40), 2, 1, 0.9)) == {
        2: "b",
        4: "a",
    }


def test_sparse_batch_ranks_only_affected_anchors(spark, land, tmp_path):
    rows = [("a", date(2000, 6, 15), 1, 1, 1.1), ("a", date(2023, 6, 15), 1, 1, 1.1)]
    returns.stream_anchor_leaders(
        spark, land(rows, schemas.DAILY_RETURNS_SCHEMA), str(tmp_path)
    )
    written_anchors = sorted(
        row.anchor for row in spark.read.parquet(str(tmp_path / "leaders")).collect()
    )
    assert written_anchors == [
        date(year, month, 1) for year in (2000, 2023) for month in (7, 8, 9)
    ]
