"""Tests for generating the rule grid from manually maintained files and screening it."""

from dataclasses import replace

import pytest

from rulescreen import schemas
from rulescreen.functions.branch_ids import BRANCH_FIELDS
from rulescreen.operators import branches, daily, split
from rulescreen.operators.evaluation import RuleSet, evaluate_rsi
from rulescreen.operators.grid import grid_rules
from rulescreen.plans.grid import GridPaths, export_lists, generate_branches, read_grid
from rulescreen.plans.screening import screen_full_grid
from rulescreen.queries.tables import Tables
from rulescreen.session import materialize
from rulescreen.settings import CAGR_SPLIT, SplitConfig
from rulescreen.sources.lists import read_branch_list
from tests.builders import make_bar_line, day, make_df, write_lines, write_table
from tests.compare import assert_same_rows


def write_grid_files(base_dir, signals, traded, *spec_lines):
    spec_path = write_lines(base_dir / "ranges.csv", "Indicator,Begin,End", *spec_lines)
    return GridPaths(
        write_lines(base_dir / "signals.txt", *signals),
        write_lines(base_dir / "traded.txt", *traded),
        spec_path,
    )


def test_grid_of_16_tickers_and_19_periods_has_expected_rule_count(spark, tmp_path):
    tickers = [f"T{index}" for index in range(16)]
    lines = [
        make_bar_line(index, ticker, day(0), 1.0)
        for index, ticker in enumerate(tickers)
    ]
    bars_df = make_df(spark, lines, schemas.BAR_LINES_SCHEMA)
    rules_df = grid_rules(
        read_grid(
            spark, write_grid_files(tmp_path, tickers, tickers, "RSI,2,20"), bars_df
        ).series()
    )
    assert tuple(rules_df.selectExpr("count(*)", "count(DISTINCT branch)").first()) == (
        525_312,
        525_312,
    )


def test_branch_list_is_overwritten_and_decodes_to_grid_rules(spark, tmp_path, caplog):
    lines = [
        make_bar_line(1, "ZZZ", day(0), 1.0),
        make_bar_line(2, "a.x", day(0), None),
    ]
    prices_path = write_table(
        tmp_path / "bars.parquet", lines, schemas.BAR_LINES_SCHEMA
    )
    caplog.set_level("INFO", "rulescreen")
    for attempt, spec_lines in enumerate(
        (["RSI,2,9"], ["RSI,2,9", "mood,3,2", "broken,x,3", "Rsi, 4, 5"])
    ):
        paths = write_grid_files(
            tmp_path / str(attempt),
            ["ZZZ\r", "", "A.X", "zzz", "NONE"],
            ["ZZZ", " A.X"],
            *spec_lines,
        )
        rules_df = generate_branches(spark, paths, prices_path, str(tmp_path))
    assert "Generated 864 branches" in caplog.text
    written_df = branches.listed_rules(
        read_branch_list(spark, str(tmp_path / "branches"))
    )
    assert_same_rows(written_df, rules_df.select("branch", *BRANCH_FIELDS))

    first_rules_df = read_grid(
        spark, paths, spark.read.parquet(prices_path)
    ).first_branches(3)
    assert dict(first_rules_df.collect()) == {
        1: "rsi-4-ZZZ-<-1-1-ZZZ",
        2: "rsi-4-ZZZ-<-1-1-A.X",
        3: "rsi-4-ZZZ->-1-1-ZZZ",
    }


def test_exported_lists_preserve_generation_order(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    exported_paths = export_lists(spark, tables.grid_paths(), str(tmp_path))
    grids = (
        read_grid(spark, paths, tables.read("price_bars"))
        for paths in (exported_paths, tables.grid_paths())
    )
    assert_same_rows(*(grid.first_branches(10_000) for grid in grids))


@pytest.fixture(scope="module")
def all_grid_cells(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    rules_df = grid_rules(
        read_grid(spark, tables.grid_paths(), tables.read("price_bars"))
        .rsi_only()
        .series()
    )
    return materialize(
        daily.monthly_metrics(
            evaluate_rsi(RuleSet.of_rules(rules_df), tables.closes()).rule_months()
        )
    )


@pytest.mark.parametrize(
    "screen",
    [
        replace(CAGR_SPLIT, top_n=40, min_days_in_market=0.6),
        SplitConfig(
            "2009-01",
            "2009-08",
            "2016-06",
            "2017-06",
            top_n=150,
            min_cagr=-100,
            min_days_in_market=0.05,
        ),
    ],
)
def test_optimized_screen_matches_exhaustive_evaluation(
    spark, odd_dir, all_grid_cells, tmp_path, screen
):
    tables = Tables(spark, odd_dir)
    report_df = screen_full_grid(
        spark, tables.grid_paths(), tables.path("price_bars"), str(tmp_path), screen
    )
    assert report_df.count() == screen.top_n + 1
    assert_same_rows(
        report_df,
        split.cagr_report(split.split_metrics(all_grid_cells, screen), screen),
    )
    reasons = {
        row.reason
        for row in spark.read.parquet(str(tmp_path / "failed_branches")).collect()
    }
    assert reasons == {"no_signal_data", "unknown_indicator", "no_common_dates"}
