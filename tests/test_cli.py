"""Tests for CLI argument parsing and end-to-end runs from input files to a report."""

from datetime import date

import pytest

from rulescreen import cli
from tests.builders import day, make_random_walk, read_lines, write_lines


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


def test_presets_supply_defaults():
    args = cli.build_parser().parse_args(
        "walk-forward-averages --returns r --output o --top-n 7".split()
    )
    assert (args.top_n, args.look_back_days, args.first_anchor) == (
        7,
        1080,
        date(2006, 2, 1),
    )


@pytest.mark.parametrize(
    "command",
    [
        "walk-forward --returns missing",
        "walk-forward --returns missing --output o",
        "walk-forward --returns missing --output o --mode weekly",
        "query --name unknown --data-dir missing",
    ],
)
def test_exits_on_invalid_arguments(run, command):
    with pytest.raises(SystemExit):
        run(command)


def test_chained_jobs_produce_same_report_as_single_job(run, tmp_path):
    for ticker in ("AAA", "BBB"):
        bars = [
            f"{day(offset):%Y%m%d} 00:00,1,1,1,{close},9"
            for offset, close in enumerate(make_random_walk(100, ticker))
        ]
        write_lines(
            tmp_path / "data" / f"{ticker}.csv",
            "date,open,high,low,close,volume",
            *bars,
        )
    tickers_path = write_lines(tmp_path / "tickers.txt", "AAA", "BBB")
    spec_path = write_lines(tmp_path / "ranges.csv", "Indicator,Begin,End", "RSI,2,3")
    grid_args = f"--signal-list {tickers_path} --traded-list {tickers_path} --indicator-spec {spec_path} --prices {tmp_path}/data"
    split_args = "--back-start 2024-01 --back-end 2024-02 --forward-start 2024-03 --forward-end 2024-04 --top-n 20"

    run(f"generate-branches {grid_args} --output {tmp_path}")
    input_args = f"--branch-list {tmp_path}/branches --prices {tmp_path}/data"
    run(
        f"build-monthly-store {input_args} --store {tmp_path}/store --output {tmp_path}"
    )
    run(
        f"back-forward-report --shards {tmp_path}/store {split_args} --output {tmp_path}/chained"
    )
    run(f"screen-full-grid {grid_args} {split_args} --output {tmp_path}/single")

    reports = (
        read_lines(tmp_path / name, "report_*/*.csv") for name in ("chained", "single")
    )
    chained, single = ([line.split(",")[:2] for line in lines] for lines in reports)
    assert len(chained) == 22
    assert chained == single
