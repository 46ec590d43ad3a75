"""Tests for the RSI recurrence, resuming from saved state, and indicator files."""

import pandas as pd
import pytest
from rulescreen.operators.rsi import rsi_table
from tests.builders import make_closes_df, day, make_random_walk, write_table


def collect_rsi_series(rsi_df):
    sorted_rows = rsi_df.orderBy("trade_date").collect()
    keys = {(row.ticker, row.period) for row in sorted_rows}
    return {
        key: [row.rsi for row in sorted_rows if (row.ticker, row.period) == key]
        for key in keys
    }


def test_rsi_matches_known_values(spark):
    assert collect_rsi_series(
        rsi_table(
            make_closes_df(spark, AAA=[10, 11, 10, 12, 12, 9], FLAT=[5, None, 5, 5]),
            [2, 3],
        )
    ) == {
        ("AAA", 2): [None, 100.0, 33.3, 81.8, 81.8, 15.3],
        ("AAA", 3): [None, None, 40.0, 78.6, 78.6, 24.8],
        ("FLAT", 2): [None, 100.0, 100.0],
        ("FLAT", 3): [None, None, 100.0],
    }


def test_rsi_matches_pandas_exponential_smoothing(spark):
    closes = make_random_walk(400, "smoothing")
    deltas = pd.Series(closes).diff().fillna(0)
    for (_, period), rsi_values in collect_rsi_series(
        rsi_table(make_closes_df(spark, AAA=closes), [2, 14, 200])
    ).items():
        avg_gain, avg_loss = (
            series.clip(lower=0).ewm(alpha=1 / period, adjust=False).mean()
            for series in (deltas, -deltas)
        )
        assert rsi_values[period - 1 :] == pytest.approx(
            list(100 * avg_gain / (avg_gain + avg_loss))[period - 1 :], abs=0.0500001
        )
