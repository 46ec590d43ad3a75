"""Reference implementations for price bars, payload ingestion, refreshes and indicator series."""

import json
import math
import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import cache
from itertools import pairwise

from tests.plain_loops.common import WHITESPACE, finite, group_by, safe_divide, table

TODAY = date(2024, 6, 28)


def parse_datetime_strict(text, fmt):
    with suppress(TypeError, ValueError):
        if (parsed := datetime.strptime(text, fmt)).strftime(fmt) == text:
            return parsed.date()
    return None


def entries(folder, name):
    return list(
        dict.fromkeys(
            filter(
                None,
                (line.strip(WHITESPACE) for _, line in sorted(table(folder, name))),
            )
        )
    )


@cache
def bars(folder):
    bars_by_ticker = {line.ticker.upper(): {} for line in table(folder, "price_bars")}
    for line in sorted(table(folder, "price_bars")):
        if (
            (day := parse_datetime_strict(line.date_text, "%Y%m%d 00:00"))
            and finite(line.close_price)
            and line.close_price >= 0
        ):
            bars_by_ticker[line.ticker.upper()][day] = line
    return {
        ticker: dict(sorted(ticker_bars.items()))
        for ticker, ticker_bars in bars_by_ticker.items()
    }


def closes(folder):
    return {
        ticker: {day: bar.close_price for day, bar in ticker_bars.items()}
        for ticker, ticker_bars in bars(folder).items()
        if ticker_bars
    }


def rsi(series, period):
    avg_gain = 0
    avg_loss = 0
    values = dict.fromkeys(series)
    for bar_count, ((_, prev_close), (day, close)) in enumerate(
        pairwise(series.items()), 2
    ):
        avg_gain += (max(close - prev_close, 0) - avg_gain) / period
        avg_loss += (max(prev_close - close, 0) - avg_loss) / period
        if bar_count >= period:
            values[day] = (
                round(10 * (100 - 100 / (1 + avg_gain / avg_loss))) / 10
                if avg_loss
                else 100.0
            )
    return values


@cache
def filed_series(folder):
    series_by_key = {}
    for name, text in sorted(table(folder, "indicator_files")):
        header, *lines = (line.split(",") for line in re.split("\r?\n", text or ""))
        for fields in (
            lines
            if name.endswith(".csv") and name != "last_updated.csv" and "date" in header
            else ()
        ):
            if len(fields) == len(header) and (
                day := parse_datetime_strict(
                    fields[header.index("date")], "%Y%m%d 00:00"
                )
            ):
                for column, field in zip(header, fields):
                    if parts := re.fullmatch("([a-z]+)_([0-9]{1,9})", column):
                        value = (
                            float(field)
                            if re.fullmatch(r"[-+]?[0-9.]+([eE][-+]?\d+)?", field)
                            else None
                        )
                        key = parts[1], int(parts[2]), name.removesuffix(".csv").upper()
                        series_by_key.setdefault(key, {})[day] = (
                            value if finite(value) else None
                        )
    return series_by_key


def parse_payload_bars(payload):
    def get_number(element, name):
        return (
            element[name]
            if type(element.get(name)) in (int, float) and finite(element[name])
            else None
        )

    bars_by_date = {}
    with suppress(TypeError, KeyError, ValueError):
        for element in (
            element
            for element in json.loads(payload.body)["historical"]
            if isinstance(element, dict)
        ):
            day, close = parse_datetime_strict(
                element.get("date"), "%Y-%m-%d"
            ), get_number(element, "adjClose")
            if (
                day
                and TODAY - timedelta(9125) <= day <= TODAY
                and close is not None
                and close >= 0
            ):
                volume = get_number(element, "volume")
                int_volume = (
                    int(volume)
                    if volume is not None and -(2**63) <= volume < 2**63
                    else None
                )
                bars_by_date.setdefault(
                    day,
                    (
                        *(
                            get_number(element, name)
                            for name in ("open", "high", "low")
                        ),
                        close,
                        int_volume,
                    ),
                )
    return dict(sorted(bars_by_date.items()))


def get_latest_closes(folder):
    payloads = sorted(
        table(folder, "price_payloads"),
        key=lambda payload: (payload.fetched_at, payload.payload_id),
    )
    parsed = (
        (payload.symbol.upper(), parse_payload_bars(payload)) for payload in payloads
    )
    return {
        ticker: {day: bar[3] for day, bar in ticker_bars.items()}
        for ticker, ticker_bars in parsed
        if ticker_bars
    }


def get_refreshed_closes(folder):
    listed = {
        entry.lower()
        for name in ("signal_tickers", "traded_tickers")
        for entry in entries(folder, name)
    }
    valid_rows = [
        row
        for row in table(folder, "refresh_ledger")
        if parse_datetime_strict(row.updated, "%Y-%m-%d %H:%M:%S")
    ]
    stale = listed - {
        symbol.lower()
        for symbol, updated in valid_rows
        if updated >= f"{TODAY} 16:00:00"
    }
    return {
        ticker: series
        for ticker, series in get_latest_closes(folder).items()
        if ticker.lower() in stale
    }


def expected_ingest_price_json(folder):
    for payload in table(folder, "price_payloads"):
        for day, bar in parse_payload_bars(payload).items():
            yield payload.payload_id, payload.symbol.upper(), day, *bar


def expected_available_tickers(folder):
    signals, traded = (
        {*map(str.upper, entries(folder, name))}
        for name in ("signal_tickers", "traded_tickers")
    )
    for ticker in signals | traded | set(bars(folder)):
        days, sources = bars(folder).get(ticker, ()), (signals, traded, bars(folder))
        yield ticker, *(ticker in source for source in sources), len(days), min(
            days, default=None
        ), max(days, default=None)


def expected_bar_quality_report(folder):
    for ticker, lines in group_by(
        table(folder, "price_bars"), lambda line: line.ticker.upper()
    ).items():
        dated_lines, deduplicated = [
            line
            for line in lines
            if parse_datetime_strict(line.date_text, "%Y%m%d 00:00")
        ], bars(folder)[ticker]
        valid_lines = [
            line
            for line in dated_lines
            if finite(line.close_price) and line.close_price >= 0
        ]
        outcome_counts = [
            len(before) - len(after)
            for before, after in pairwise(
                [lines, dated_lines, valid_lines, deduplicated, []]
            )
        ]
        ranges = [(bar.high_price, bar.low_price) for bar in deduplicated.values()]
        inverted_count = sum(
            finite(high) and finite(low) and high < low for high, low in ranges
        )
        max_gap_days = max(
            ((next_day - day).days for day, next_day in pairwise(deduplicated)),
            default=None,
        )
        yield ticker, len(lines), *outcome_counts, sum(
            bar.close_price == 0 for bar in deduplicated.values()
        ), inverted_count, max_gap_days


def expected_price_spikes(folder):
    for ticker, series in closes(folder).items():
        for prev_day, day, next_day in zip(series, [*series][1:], [*series][2:]):
            prev_close = series[prev_day]
            close = series[day]
            next_close = series[next_day]
            if (
                prev_close
                and abs(close - prev_close) >= prev_close / 2
                and abs(next_close - prev_close) <= prev_close / 10
            ):
                yield ticker, day, close, prev_close, next_close, (
                    "up" if close > prev_close else "down"
                )


def expected_price_revisions(folder):
    for ticker, new in get_latest_closes(folder).items():
        old = closes(folder).get(ticker, {})
        yield from (
            (ticker, day, "added", None, new[day]) for day in new.keys() - old.keys()
        )
        yield from (
            (ticker, day, "removed", old[day], None) for day in old.keys() - new.keys()
        )
        restated = (
            day for day in old.keys() & new.keys() if abs(old[day] - new[day]) > 1e-9
        )
        yield from ((ticker, day, "restated", old[day], new[day]) for day in restated)


def expected_publish_ticker_files(folder):
    header = "date,open,high,low,close,volume"
    signals = {*map(str.upper, entries(folder, "signal_tickers"))}
    for ticker, series in closes(folder).items():
        if re.fullmatch(r"[^/:\x00-\x1f]+", ticker):
            fields = [
                value for bar in bars(folder)[ticker].values() for value in bar[3:]
            ]
            empty_count = sum(value is None or math.isnan(value) for value in fields)
            summary = (
                f"{min(series):%Y%m%d} 00:00",
                f"{max(series):%Y%m%d} 00:00",
                sum(series.values()),
            )
            yield "data", f"{ticker}.csv", header, len(series), empty_count, *summary, 0
            if ticker in signals:
                rsi_values = [
                    value
                    for period in range(2, 201)
                    for value in rsi(series, period).values()
                ]
                empty_count += 1 + [
                    *rsi_values,
                    *(safe_divide(*pair) for pair in pairwise(series.values())),
                ].count(None)
                indicator_header = ",".join(
                    [
                        header,
                        "pct_change",
                        *(f"rsi_{period}" for period in range(2, 201)),
                    ]
                )
                yield "indicator_data", f"{ticker}.csv", indicator_header, len(
                    series
                ), empty_count, *summary, sum(filter(None, rsi_values))
