"""Tests for refreshing a bar directory, including reruns and recovery after an interruption."""

from dataclasses import replace
from datetime import datetime

import pytest

from rulescreen import schemas
from rulescreen.operators.bars import clean_closes
from rulescreen.plans import prices
from tests.builders import (
    make_bar_line,
    day,
    make_payload_body,
    write_lines,
    write_table,
)

NOW = datetime(2024, 1, 10, 18)
STALE_TICKERS = [f"S{index}" for index in range(6)]
EXPECTED_CLOSES = sorted(
    [
        ("BROKEN", day(0), 1),
        ("FRESH", day(0), 1),
        *((ticker, day(5), 2) for ticker in STALE_TICKERS),
    ]
)
EXPECTED_LEDGER = {
    "fresh": "2024-01-10 16:00:00",
    **{ticker.lower(): "2024-01-10 18:00:00" for ticker in STALE_TICKERS},
}


@pytest.fixture
def paths(spark, tmp_path):
    body_by_ticker = {
        **dict.fromkeys([*STALE_TICKERS, "FRESH"], make_payload_body({day(5): 2.0})),
        "BROKEN": "{",
    }
    payloads = [
        (index, ticker.lower(), NOW, body)
        for index, (ticker, body) in enumerate(body_by_ticker.items())
    ]
    bar_lines = [
        make_bar_line(index, ticker, day(0), 1.0)
        for index, ticker in enumerate(list(body_by_ticker)[1:])
    ]
    price_paths = prices.PricePaths(
        write_lines(tmp_path / "signals.txt", *STALE_TICKERS),
        write_lines(tmp_path / "traded.txt", "FRESH", "BROKEN", "S0", "SILENT"),
        write_table(tmp_path / "payloads.parquet", payloads, schemas.PAYLOADS_SCHEMA),
        str(tmp_path / "bars"),
        str(tmp_path / "ledger"),
    )
    ledger_entries = ["fresh,2024-01-10 16:00:00", "S1,2024-01-10 15:59:59"]
    old_ledger_path = write_lines(
        tmp_path / "old.csv", "symbol,updated", *ledger_entries
    )
    old_bars_path = write_table(
        tmp_path / "old.parquet", bar_lines, schemas.BAR_LINES_SCHEMA
    )
    prices.import_prices(
        spark, old_bars_path, old_ledger_path, price_paths.bars, price_paths.ledger
    )
    return price_paths


def test_invalid_ledger_path_fails_refresh_before_modifying_bars(
    spark, paths, tmp_path
):
    files_before = set((tmp_path / "bars").rglob("*.csv"))
    with pytest.raises(ValueError, match="ledger folder"):
        prices.refresh_prices(
            spark, replace(paths, ledger=str(tmp_path / "old.csv")), NOW, str(tmp_path)
        )
    assert set((tmp_path / "bars").rglob("*.csv")) == files_before
