"""Small synthetic input tables covering malformed data and edge cases."""

import itertools
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from rulescreen.functions.dates import month_end, month_starts
from rulescreen.queries.tables import TABLE_SCHEMAS
from tests.builders import (
    INF,
    NAN,
    make_bar_line,
    make_payload_body,
    make_random_walk,
    write_table,
)

# Tickers that stress ID parsing, directory naming and CSV escaping.
EDGE_CASE_TICKERS = [
    "D-B",
    "E.X",
    "ÖL",
    "007",
    "A B",
    "P%41+",
    "X/Y",
    "_HID",
    'Q,"R',
    "NULL",
]
LARGE_ID_OFFSET = 1 << 40


def write_edge_case_tables(folder: Path) -> str:
    """Write every table, in shuffled row order, and return the folder."""
    tables = {
        "signal_tickers": _add_line_numbers(
            [
                "BBB",
                " AAA\r",
                "",
                "\t",
                "ccc",
                "AAA",
                "GONE",
                "BAD",
                "FLAT\x0b",
                "NEW",
                "\xa0ONE",
                "OLD",
            ]
            + EDGE_CASE_TICKERS
        ),
        "traded_tickers": _add_line_numbers(["BBB ", "AAA", "", "BBB", "nodata"]),
        "indicator_spec": [
            (1, "rsi", None, 9),
            (2, "Flow", 14, 14),
            (3, "RSI", 7, 9),
            (4, "mood", 9, 5),
            (LARGE_ID_OFFSET, "Rsi", 1, 2),
            (LARGE_ID_OFFSET + 1, "RSI", 3, None),
            (LARGE_ID_OFFSET + 2, None, 2, 3),
        ],
        "refresh_ledger": _make_ledger(),
        "price_payloads": _make_payloads(),
        "price_bars": _make_bar_lines(),
        "indicator_files": _make_indicator_files(),
        "branch_list": _add_line_numbers(_make_branch_lines()),
        "daily_returns": _make_daily_returns(),
        "monthly_shards": _make_monthly_shards(),
    }
    for name, rows in tables.items():
        write_table(
            folder / f"{name}.parquet",
            random.Random(name).sample(rows, len(rows)),
            TABLE_SCHEMAS[name],
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write every table without rows and return the folder."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", [], schema)
    return str(folder)


def _add_line_numbers(lines: list[str]) -> list[tuple]:
    return [(LARGE_ID_OFFSET + 3 * index, line) for index, line in enumerate(lines)]


def _make_boundary_dates(first_year: int, end_date: date) -> list[date]:
    """Return five dates per month, chosen to fall on window boundaries."""
    months = month_starts(date(first_year, 1, 1), end_date)
    days = [
        day
        for start in months
        for day in (*(start + timedelta(n) for n in (0, 1, 2, 14)), month_end(start))
    ]
    return [day for day in days if day <= end_date]


def _make_ledger() -> list[tuple]:
    return [
        ("aaa", "2024-06-28 15:59:59"),
        ("AAA", "2024-06-27 23:00:00"),
        ("bbb", "2024-06-28 16:00:00"),
        ("BBB", "zzz"),
        ("ccc", None),
        ("d-b", "2024-06-31 17:00:00"),
        ("e.x", "2024-06-28 24:00:00"),
        ("007", "2024-06-28 17:00:00\n"),
        ("flat", "2024-06-28T17:00:00"),
        ("null", "2031-01-01 00:00:00"),
        ("gone", "2024-0"),
        ("unlisted", ' a,"b"\\ '),
        ("Blank", ""),
        (" padded ", "line\r\nbreak"),
        ("#hash", None),
        ("", "2024-06-28 17:00:00"),
        ("symbol", "updated"),
    ]


def _make_payloads() -> list[tuple]:
    days = _make_boundary_dates(2022, date(2024, 6, 28))
    noon = datetime(2024, 6, 28, 12)

    def make_body(seed: str, count: int = len(days)) -> str:
        return make_payload_body(
            dict(zip(days[-count:], make_random_walk(count, seed)))
        )

    mixed_body = """ { "historical" : [
        {"date": "2024-06-28", "adjClose": "12.5"}, {"date": "2024-06-28", "adjClose": 7, "volume": 1.2E7},
        {"date": "2024-06-28", "adjClose": 8}, {"date": "2024-06-29", "adjClose": 1}, 5, "text", null, [1], {},
        {"date": "1999-07-05", "adjClose": 0, "open": "3", "high": true, "low": [1], "volume": "9"},
        {"date": "1999-07-04", "adjClose": 1}, {"date": "2023-02-30", "adjClose": 1}, {"date": 20230105, "adjClose": 1},
        {"date": "2023-1-5", "adjClose": 1}, {"date": "2023-01-05 00:00", "adjClose": 1}, {"date": null, "adjClose": 1},
        {"date": "2023-01-06", "adjClose": -1}, {"date": "2023-01-07", "close": 4},
        {"date": "2023-01-08", "adjclose": 4}, "{\\"date\\": \\"2023-01-04\\", \\"adjClose\\": 4}",
        {"volume": 9007199254740993, "adjClose": 2.5, "extra": {"date": 1}, "date": "2023-01-09"},
        {"date": "2023-01-10", "adjClose": 1e-3, "volume": 1e19, "open": -2},
        {"date": "2023-01-13", "adjClose": 1, "volume": 9.223372036854775808E18},
        {"date": "2023-01-14", "adjClose": 1, "volume": 9223372036854775807},
        {"date": "2023-01-11", "adjClose": 3, "volume": -500.9}, {"date": "2023-01-12", "adjClose": 3, "volume": 500.9}
    ] }\n"""
    invalid_bodies = [
        None,
        "",
        " ",
        "[]",
        "{}",
        "null",
        "<html></html>",
        '{"historical": {}}',
        '{"historical": []}',
    ]
    invalid_bodies += [
        make_body("x", 3)[:-1],
        make_body("x", 3) + "}",
        make_body("x", 3) + " x",
        f"[{make_body('x', 3)}]",
    ]
    invalid_bodies += [make_body("x", 3).replace('"', "'"), make_body("x", 3) * 2]
    payloads = [
        ("aaa", noon, make_body("first")),
        ("AAA", noon, make_body("same time, landed later")),
        ("aaa", noon - timedelta(days=3), make_body("older, landed last")),
        *[("aaa", noon + timedelta(hours=1), body) for body in invalid_bodies],
        ("bbb", noon, make_body("fresh")),
        ("ccc", noon, mixed_body),
        ("gone", noon, "{}"),
        ("unlisted", noon, make_body("unlisted", 4)),
        *[
            (ticker.lower(), noon, make_body(ticker, 6))
            for ticker in ["NEW", *EDGE_CASE_TICKERS[::2]]
        ],
    ]
    return [
        (LARGE_ID_OFFSET + index, *payload) for index, payload in enumerate(payloads)
    ]


def _make_bar_lines() -> list[tuple]:
    days = _make_boundary_dates(2009, date(2024, 6, 28))
    sparse_days = [day for index, day in enumerate(days) if index % 7 != 3]
    closes_with_zeros = dict(
        zip(sparse_days, make_random_walk(len(sparse_days), "BBB"))
    )
    closes_with_zeros |= dict.fromkeys(
        [
            sparse_days[20],
            sparse_days[200],
            sparse_days[201],
            sparse_days[420],
            sparse_days[-9],
        ],
        0.0,
    )
    closes = {
        "AAA": dict(zip(days, make_random_walk(len(days), "AAA"))),
        "BBB": closes_with_zeros,
        "ccc": dict(zip(days[-40::2], make_random_walk(20, "ccc"))),
        "Ccc": dict(zip(days[-30::3], make_random_walk(10, "Ccc"))),
        "FLAT": dict.fromkeys(days[:430], 5.0),
        "ONE": {days[-1]: 1.0},
        "OLD": {date(1969, 12, 31): 2.0, date(1970, 1, 1): 3.0},
        "": {days[-2]: 4.0},
        **{
            ticker: dict(zip(days[-12:], make_random_walk(12, ticker)))
            for ticker in EDGE_CASE_TICKERS
        },
    }
    line_numbers = itertools.count(LARGE_ID_OFFSET, 2)
    lines = [
        make_bar_line(next(line_numbers), ticker, *bar)
        for ticker, bars in closes.items()
        for bar in bars.items()
    ]
    lines += [
        make_bar_line(next(line_numbers), "aaa", days[-5], close)
        for close in (77.0, None, NAN, INF, -1.0)
    ]
    lines.append(
        (
            next(line_numbers),
            "ONE",
            f"{days[-1]:%Y%m%d} 00:00",
            NAN,
            -INF,
            INF,
            1.5,
            None,
        )
    )
    lines.append(
        (
            next(line_numbers),
            "E.X",
            f"{days[-1]:%Y%m%d} 00:00",
            None,
            1.0,
            2.0,
            1e-7,
            1 << 62,
        )
    )
    invalid_dates = [None, "", "date", "2023-01-05"]
    invalid_dates += [
        "20230230 00:00",
        "20230105 16:00",
        "20230105 00:00\n",
        "00000101 00:00",
    ]
    return lines + [
        (next(line_numbers), "BAD", text, 1.0, 1.0, 1.0, 1.0, 1)
        for text in invalid_dates
    ]


def _make_indicator_files() -> list[tuple]:
    timestamps = [
        f"{day:%Y%m%d} 00:00" for day in _make_boundary_dates(2024, date(2024, 6, 28))
    ]
    fields = itertools.cycle(
        ",80,75.5,n/a,1e1,nan,90,inf, 3,-2,.5,1e999,7d,99.".split(",")
    )
    base_csv = "\n".join(
        [
            "date,close,flow_14,mood_5",
            *(f"{timestamp},1,{next(fields)},60" for timestamp in timestamps),
        ]
    )
    reordered_csv_lines = [
        "flow_014,date,Flow_3,flow_14,x_1234567890,rsi_2",
        f"1,{timestamps[0]},2,3,4,5",
        f"6,{timestamps[1]},7,8,9,10",
    ]
    return [
        (
            "AAA.csv",
            f"{base_csv}\n{timestamps[1]},1,10,10\n20240230 00:00,1,2,3\n\n{timestamps[2]},1",
        ),
        ("aaa.csv", f"mood_5,date\n,{timestamps[3]}\n"),
        ("E.X.csv", "\r\n".join(reordered_csv_lines) + "\r\n"),
        ("BBB.csv.tmp", base_csv),
        ("BBB.CSV", base_csv),
        ("last_updated.csv", base_csv),
        ("NONE.csv", None),
        ("EMPTY.csv", ""),
        ("HEAD.csv", "date,flow_14\n"),
        ("NODATE.csv", "day,flow_14\n20240101 00:00,5"),
        ("BARS.csv", f"date,close\n{timestamps[0]},5"),
    ]


def _make_branch_lines() -> list[str]:
    grid_branches = [
        f"rsi-{period}-{signal}-{condition}-{days}-{traded}"
        for period, days in ((2, 1), (3, 2), (5, 5))
        for signal, traded in (
            ("AAA", "BBB"),
            ("BBB", "AAA"),
            ("BBB", "BBB"),
            ("CCC", "E.X"),
        )
        for condition in ("<-45", ">-60")
    ]
    return [
        *grid_branches,
        *[
            "",
            " \t",
            f" {grid_branches[0]}\r",
            grid_branches[0],
            "rsi-2-AAA-<-45.0-1-BBB",
            "rsi-02-AAA->=-45.5-01-BBB",
        ],
        *["rsi-2-FLAT->-100-1-AAA", "rsi-2-FLAT->-99.9-3-BBB"],
        *["rsi-200-AAA->-0-400-AAA", "rsi-2-AAA->-0-999999999-AAA"],
        *[
            "rsi-2-ONE-<-50-1-AAA",
            "rsi-2-ÖL-<-70-1-A B",
            "rsi-2-AAA-<-" + "9" * 400 + "-1-BBB",
        ],
        *[
            "rsi-2-OLD-<-50-1-AAA",
            "rsi-2-BAD-<-50-1-AAA",
            "rsi-2-ccc-<-50-1-AAA",
            "rsi-2-AAA-<-50-1-NEW",
        ],
        *[
            "RSI-2-AAA-<-50-1-BBB",
            "rsi-1-AAA-<-50-1-BBB",
            "rsi-201-AAA-<-50-1-OLD",
            "rsi-2-NEW-<-50-1-NEW",
        ],
        *[
            "flow-14-AAA->-75-1-BBB",
            "mood-5-AAA->-50-2-AAA",
            "rsi-2-E.X-<-7-1-AAA",
            "flow-15-AAA->-75-1-BBB",
        ],
        *["rsi-2-D-B-<-5-1-AAA", "rsi-2-AAA-<-50"],
        *["rsi-2-AAA-<-50-0-BBB", "rsi-2-AAA-<-50-00-BBB", "rsi-2-AAA-<-5.-1-BBB"],
        *[
            "rsi-2-AAA--50-1-BBB",
            "rsi-9999999999-AAA-<-50-1-BBB",
            "rsi-٢-AAA-<-50-1-BBB",
            "rsi–2–AAA–<–50–1–BBB",
        ],
    ]


def _make_daily_returns() -> list[tuple]:
    days = [
        day
        for day in _make_boundary_dates(2008, date(2024, 2, 3))
        if f"{day:%Y-%m}" != "2021-09"
    ]

    def make_series(
        branch: str,
        dates: list[date],
        seed: str,
        run_id: int = 1,
        flipped: range = range(0),
    ) -> list[tuple]:
        rng = random.Random(seed)
        rows = []
        in_position = 0
        for index, day in enumerate(dates):
            factor = 1 + rng.gauss(0.004, 0.02)
            condition_met = int((rng.random() < 0.5) != (index in flipped))
            rows.append(
                (
                    branch,
                    day,
                    run_id,
                    condition_met,
                    (factor if in_position else 1.0) if index else None,
                )
            )
            in_position = condition_met
        return rows

    def make_series_with_overrides(
        branch: str, overrides: dict[int, float | None]
    ) -> list[tuple]:
        return [
            (*row[:4], overrides.get(index, row[4]))
            for index, row in enumerate(make_series(branch, days, branch))
        ]

    rows = make_series("rsi-2-AAA-<-20-1-BBB", days, "hot")
    rows += make_series("rsi-2-AAA-<-20-1-BBB", days[100:503], "rerun", run_id=7) * 3
    rows += make_series(
        "rsi-2-AAA-<-20-1-BBB", days[400:452], "newest", run_id=LARGE_ID_OFFSET
    )
    rows += make_series("rsi-2-AAA-<-45-1-BBB", days[:-7], "also listed") + make_series(
        "late", days[-9:], "late", run_id=LARGE_ID_OFFSET
    )
    rows += make_series_with_overrides(
        "faulty",
        {
            5: INF,
            6: -INF,
            50: NAN,
            51: -0.5,
            52: None,
            **dict.fromkeys(range(300, 340), NAN),
        },
    )
    rows += [("faulty", days[50], 7, 2, None), ("faulty", days[300], 7, -1, NAN)]
    rows += make_series_with_overrides(
        "ruined", {702: 0.0}
    ) + make_series_with_overrides("ruined at a month start", {705: 0.0})
    rows += make_series_with_overrides("ruined at once", {1: 0.0})
    rows += [("never falls", day, 1, 1, 1.01) for day in days[600:]] + [
        ("lone", date(2018, 12, 31), 1, 1, 1.5)
    ]
    rows += [
        (branch, day, 1, 0, 1.0) for branch in ("idle", "Idle") for day in days[-50:]
    ]
    rows += [
        ("far", date(1969, 12, 31), 1, 1, 1.1),
        ("far", date(2040, 1, 1), 1, 1, 0.9),
    ]
    rows += make_series("ends early", days[:655], "early") + make_series(
        "skips a month", days[:655] + days[660:], "skips"
    )
    for step in range(8):
        rows += make_series(
            f"rsi-3-CCC->-{70 + step}-1-AAA",
            days[-200:],
            "chain",
            flipped=range(7 * step),
        )
        flipped_indices = range(100, 100 + 6 * step)
        rows += make_series(
            f"rsi-3-T{step % 3}->-{70 + step}-1-AAA",
            days[-200:],
            "chain",
            flipped=flipped_indices,
        )
    for branch in ("", "a,b/c%20=é.", "😀", "\uffff", " padded "):
        rows += [(branch, day, 1, 1, 1.02) for day in days[-30:]]
    return rows


def _make_monthly_shards() -> list[tuple]:
    months = [
        f"{start:%Y-%m}" for start in month_starts(date(2008, 3, 1), date(2019, 4, 1))
    ]
    months.remove("2012-07")

    def make_cells(
        branch: str, labels: list[str], seed: str, drift: float = 0.01, shard: int = 1
    ) -> list[tuple]:
        rng = random.Random(seed)
        volatility = rng.uniform(0.01, 0.08)
        return [
            (
                branch,
                label,
                shard,
                [5.0, rng.random(), INF, 1 + rng.gauss(drift, volatility)],
            )
            for label in labels
        ]

    rows = []
    for step in range(12):
        rows += make_cells(
            f"rsi-{2 + step // 3}-AAA-<-{10 + step}-1-BBB",
            months,
            "slope",
            0.004 + step / 2000,
        )
    for threshold in (
        "24",
        "24.25",
        "25",
        "25.0",
        "025",
        "25.25",
        "25.5",
        "26",
        "26.25",
        "26.3",
        "28",
        "9" * 20,
    ):
        rows += make_cells(f"rsi-5-CCC->-{threshold}-1-AAA", months, threshold)
    rows += make_cells("rsi-6-CCC->-25-1-AAA", months, "25") + make_cells(
        "rsi-5-CCC->-25-2-AAA", months, "days"
    )
    for branch in (
        "😀",
        "\uffff",
        "a.b`c",
        "A.B`C",
        "month-year",
        " rsi-5-CCC->-25-1-AAA",
    ):
        rows += make_cells(branch, months, "tie")
    rows += make_cells("ends early", months[:100], "early") + make_cells(
        "starts late", months[30:], "late"
    )
    rows += make_cells(
        "holey",
        [label for label in months if label not in ("2010-12", "2011-02")],
        "holey",
    )
    rows += [("idle", label, 1, [0.0, 0.0, NAN, 1.0]) for label in months]
    rows += [("steady", label, 1, [0.0, 0.03, NAN, 1.01]) for label in months]
    rows += make_cells("restated", months, "old") + make_cells(
        "restated", months[20:60], "new", shard=LARGE_ID_OFFSET
    )
    invalid_cells = [
        None,
        [],
        [1.0, 0.5, 1.0],
        [1.0, 0.5, 1.0, 2.0, 3.0],
        [NAN, NAN, 1.0, 2.0],
        [-INF, 0.5, None, INF],
    ]
    rows += [
        ("restated", label, LARGE_ID_OFFSET + 1, cell)
        for label, cell in zip(months[30:], invalid_cells)
    ]
    rows += make_cells("ruined", months, "ruined") + [
        ("ruined", "2011-01", 2, [None, 0.5, -INF, 0.0])
    ]
    rows += make_cells("negative", months, "negative")
    rows += [("negative", label, 2, [NAN, 1.0, 1.0, -1.1]) for label in months[40:42]]
    invalid_labels = ("2011-13", "2011-1", "2011-01\n", "", "0000-01")
    rows += [("bad labels", label, 1, [1.0, 0.5, 1.0, 2.0]) for label in invalid_labels]
    return [*rows, ("only null", "2007-01", 1, None)]
