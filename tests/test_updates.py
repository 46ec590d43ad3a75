"""Tests for the output of nightly updates and list edits, which must match a full rebuild. All prices are synthetic."""

from datetime import time

import pandas as pd
import pytest

from rulescreen import schemas
from rulescreen.operators import branches
from rulescreen.operators.evaluation import evaluate_changes
from rulescreen.plans import list_edits, prices
from rulescreen.session import clone_session
from rulescreen.sources import folders
from tests.builders import (
    make_bar_line,
    make_closes_df,
    day,
    make_df,
    list_dir_names,
    make_random_walk,
    simulate_new_run,
    stop,
    write_lines,
    write_table,
)
from tests.compare import assert_rows_match_tuples
from tests.plain_loops.common import decoded
from tests.plain_loops.rules import evaluate_rsi_rules

MOVING = "rsi-2-AAA->-50-1-AAA"
STREAK = "rsi-3-BBB-<-60-3-AAA"
STEADY = "rsi-2-BBB->-50-1-BBB"


def history(ticker, num_days):
    return dict(zip(map(day, range(num_days)), make_random_walk(num_days, ticker)))


def evaluate_with_reference(branch_ids, closes):
    return evaluate_rsi_rules(
        {branch: decoded(branch) for branch in branch_ids}, closes
    )


def daily_rows(results_by_branch):
    return [
        (branch, result.date, result.met, result.factor)
        for branch, daily_results in results_by_branch.items()
        for result in daily_results
    ]


def write_bar_table(path, closes):
    rows = [
        (ticker, *bar) for ticker, series in closes.items() for bar in series.items()
    ]
    return write_table(
        path,
        [make_bar_line(index, *row) for index, row in enumerate(rows)],
        schemas.BAR_LINES_SCHEMA,
    )


def test_incremental_evaluation_looks_back_across_gaps_and_sparse_months(spark):
    sparse_closes = [
        close if index % 29 == 0 or index > 300 else None
        for index, close in enumerate(make_random_walk(330, 1))
    ]
    closes = {
        "AAA": history("AAA", 330),
        "BBB": {
            day(index): close for index, close in enumerate(sparse_closes) if close
        },
    }
    start_dates = [None, day(-40), day(0), day(31), day(130), day(305), day(999)]
    changes = [
        (f"rsi-2-AAA->-{10 + index}-{days}-BBB", start_date)
        for index, start_date in enumerate(start_dates)
        for days in (1, 3, 20)
    ]
    rules_df = branches.well_formed(
        make_df(spark, changes, "branch string, changed_from date")
    )
    actual_df = evaluate_changes(
        rules_df,
        make_closes_df(spark, AAA=list(closes["AAA"].values()), BBB=sparse_closes),
    ).daily()
    full_history_rows = daily_rows(evaluate_with_reference(dict(changes), closes))
    expected = [
        row for row in full_history_rows if row[1] >= (dict(changes)[row[0]] or day(0))
    ]
    assert_rows_match_tuples(
        actual_df.select(
            "branch", "trade_date", "condition_met", "trade_returns_day"
        ).toArrow(),
        expected,
    )


@pytest.fixture
def edit(spark, tmp_path):
    """Return a function that applies a rule list, with two rules per shard, and returns each rule's status."""
    bars_path = write_bar_table(
        tmp_path / "bars.parquet",
        {ticker: history(ticker, 40) for ticker in ("AAA", "BBB")},
    )

    def apply_edits(*branch_ids):
        output_dirs = f"{tmp_path}/daily", f"{tmp_path}/shards", str(tmp_path)
        branch_list_path = write_lines(tmp_path / "list.txt", *branch_ids)
        return dict(
            list_edits.apply_list_edits(
                spark, branch_list_path, bars_path, *output_dirs, shard_size=2
            ).collect()
        )

    return apply_edits


def read_shard_columns(shards_dir):
    shards = {
        name: pd.read_parquet(shards_dir / name) for name in list_dir_names(shards_dir)
    }
    assert all(
        shard.index.tolist() == ["2024-01", "2024-02"] for shard in shards.values()
    )
    assert all(shard.index.name == "month-year" for shard in shards.values())
    return {
        name.removesuffix(".parquet"): shard.columns.tolist()
        for name, shard in shards.items()
    }


def test_list_edit_affects_only_added_and_dropped_rules_and_recovers_on_rerun(
    edit, tmp_path, monkeypatch
):
    rule_1, rule_2, rule_3, rule_4, rule_5, rule_6, new_rule = (
        f"rsi-2-AAA->-{threshold}-1-BBB" for threshold in range(41, 48)
    )
    assert set(edit(rule_1, rule_2, rule_3, rule_4, rule_5, rule_6).values()) == {
        "added"
    }
    original_inode = (tmp_path / "shards" / "shard-0.parquet").stat().st_ino

    simulate_new_run(monkeypatch)
    edited_rules = rule_1, rule_2, rule_3, new_rule, "rsi-2-GONE->-1-1-BBB"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move_over", stop)
        edit(*edited_rules)
    assert read_shard_columns(tmp_path / "shards")["shard-1"] == [rule_3, rule_4]
    files_before_rerun = sorted((tmp_path / "daily").glob("commit=*/*/*/*.parquet"))

    assert edit(*edited_rules) == dict.fromkeys(edited_rules[:4], "kept") | {
        edited_rules[4]: "failed"
    }
    assert read_shard_columns(tmp_path / "shards") == {
        "shard-0": [rule_1, rule_2],
        "shard-1": [rule_3, new_rule],
    }
    assert (tmp_path / "shards" / "shard-0.parquet").stat().st_ino == original_inode
    assert (
        sorted((tmp_path / "daily").glob("commit=*/*/*/*.parquet"))
        == files_before_rerun
    )
    row_counts = (
        pd.read_parquet(tmp_path / "daily")
        .groupby(["branch", "run_id"])
        .size()
        .to_dict()
    )
    assert row_counts == {
        (rule_1, 1): 40,
        (rule_2, 1): 40,
        (rule_3, 1): 40,
        (new_rule, 2): 40,
    }
    assert pd.read_parquet(tmp_path / "failed_branches").values.tolist() == [
        [edited_rules[4], "no_signal_data"]
    ]
