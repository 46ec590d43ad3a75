"""End-to-end tests of job output, reruns and interruptions on handcrafted files. All prices are synthetic."""

from dataclasses import replace

import pandas as pd
import pytest

from rulescreen import schemas
from rulescreen.operators import bars, daily, grid, split
from rulescreen.operators.evaluation import RuleSet, evaluate_rsi
from rulescreen.operators.grid_screen import grid_split_metrics
from rulescreen.plans import prices, walk_forward
from rulescreen.session import materialize
from rulescreen.settings import SplitConfig, WalkForwardConfig
from tests.builders import (
    make_closes_df,
    day,
    make_df,
    make_random_walk,
    stop,
    write_lines,
    write_table,
)
from tests.compare import assert_same_rows

FLOW_RULE = "flow-14-AAA->-50-1-AAA"
RSI_RULE = "rsi-2-AAA->-50-1-AAA"
TWO_MONTH_SPLIT = SplitConfig("2024-01", "2024-01", "2024-02", "2024-02")


@pytest.fixture
def ticker_files(tmp_path):
    lines = [
        "20240130 00:00,10,60",
        "20240131 00:00,12,60",
        "20240201 00:00,18,40",
        "20240202 00:00,9,40",
    ]
    write_lines(tmp_path / "files" / "AAA.csv", "date,close,flow_14", *lines)
    return str(tmp_path / "files")


def collect_ranked_returns(report_df):
    columns = ("branch", "back_gross_return_percent", "forward_gross_return_percent")
    return [
        (branch, round(back), round(forward))
        for branch, back, forward in report_df.where("rank > 0")[columns].collect()
    ]


def test_merged_walk_forward_summaries_are_written_in_order_as_parquet_and_csv(
    spark, tmp_path
):
    rows = [("a", day(offset), 1, 1, 1.001) for offset in range(100)]
    config = WalkForwardConfig(
        "whole_months", first_anchor=day(31), last_anchor=day(60)
    )
    returns_path = write_table(
        tmp_path / "returns.parquet", rows, schemas.DAILY_RETURNS_SCHEMA
    )
    walk_forward.merge_walk_summaries(
        spark, returns_path, str(tmp_path), [config, replace(config, mode="snap_start")]
    )
    (csv_file,) = (tmp_path / "merged_summary_csv").glob("*.csv")
    for summary in (
        pd.read_csv(csv_file),
        pd.read_parquet(tmp_path / "merged_summary"),
    ):
        assert summary["mode"].tolist() == ["snap_start"] * 2 + ["whole_months"] * 2
        assert summary.forward_end.astype(str).tolist() == [
            "2024-03-02",
            *["2024-03-31"] * 3,
        ]
        assert summary.avg_forward_cagr.tolist() == pytest.approx(
            [100 * (1.001**252 - 1)] * 4
        )


def test_grid_screen_top_n_matches_full_ranking_with_large_tied_scores(spark):
    rising_closes = [
        close * 1.008**offset
        for offset, close in enumerate(make_random_walk(1400, "soaring"))
    ]
    closes_df = make_closes_df(
        spark, AAA=make_random_walk(1400, "signal"), BBB=rising_closes
    )
    schema = "indicator string, period int, indicator_ticker string, days int, trading_ticker string"
    series_df = make_df(
        spark, [("rsi", period, "AAA", 1, "BBB") for period in range(2, 21)], schema
    )
    full_config = SplitConfig("2024-03", "2027-06", "2027-07", "2027-09")
    monthly_df = daily.monthly_metrics(
        evaluate_rsi(RuleSet.of_grid(series_df), closes_df).rule_months()
    )
    expected_df = split.winners(
        split.split_metrics(monthly_df, full_config), full_config
    ).where("rank <= 100")
    top_n_config = replace(full_config, top_n=100)
    assert_same_rows(
        split.winners(
            grid_split_metrics(series_df, closes_df, top_n_config), top_n_config
        ),
        expected_df,
    )


@pytest.mark.parametrize("forward", [("2024-05", "2024-09"), ("2030-01", "2030-02")])
def test_grid_screen_compounding_exactly_matches_store_with_gaps_and_zero_closes(
    spark, forward
):
    bad_closes = {45: 0, 46: 0, 100: None, 101: None, 200: 0}
    traded = [
        bad_closes.get(offset, close)
        for offset, close in enumerate(make_random_walk(300, "traded"))
    ]
    closes_df = make_closes_df(spark, AAA=make_random_walk(300, "signal"), BBB=traded)
    schema = "indicator string, period int, indicator_ticker string, days int, trading_ticker string"
    series_df = make_df(
        spark, [("rsi", period, "AAA", 1, "BBB") for period in (2, 5, 40)], schema
    )
    config = SplitConfig("2024-01", "2024-06", *forward)
    exact_columns = ("branch", "back_returns", "back_cagr", "forward_cagr")
    monthly_df = daily.monthly_metrics(
        evaluate_rsi(RuleSet.of_grid(series_df), closes_df).rule_months()
    )
    expected_df, actual_df = map(
        materialize,
        (
            split.split_metrics(monthly_df, config),
            grid_split_metrics(series_df, closes_df, config),
        ),
    )
    assert actual_df.count() == 3 * grid.RULES_PER_SERIES
    assert sorted(actual_df.select(*exact_columns).collect()) == sorted(
        expected_df.select(*exact_columns).collect()
    )
    assert_same_rows(actual_df.drop("back_returns"), expected_df.drop("back_returns"))


def test_first_branches_limits_grid_expansion_to_about_the_requested_count(
    spark, monkeypatch
):
    row_counts, first_rows = [], grid.first_rows
    monkeypatch.setattr(
        grid,
        "first_rows",
        lambda *args: row_counts.append(args[0].count()) or first_rows(*args),
    )
    spec_df = make_df(spark, [(1, "rsi", 2, 200)], schemas.INDICATOR_SPEC_SCHEMA)
    for num_tickers, last_branch in (
        (3, "rsi-5-T0->-5-1-T0"),
        (1000, "rsi-2-T0-<-1-1-T999"),
    ):
        tickers_df = spark.range(num_tickers).selectExpr(
            "id AS line_no", "concat('T', id) AS ticker"
        )
        rules_df = grid.Grid.from_lists(
            tickers_df, tickers_df, spec_df, tickers_df.select("ticker")
        ).first_branches(1000)
        assert max(rules_df.collect()) == (1000, last_branch)
    assert row_counts == [1002, 1000]


def test_price_spike_requires_move_of_at_least_50_percent_and_reversal(spark):
    closes_df = make_closes_df(
        spark,
        UP=[100, 150, 100],
        DOWN=[100, 50, 109],
        SMALL=[100, 66, 100],
        CRASH=[100, 151, 10],
    )
    assert dict(
        bars.detect_price_spikes(closes_df).select("ticker", "direction").collect()
    ) == {"UP": "up", "DOWN": "down"}
