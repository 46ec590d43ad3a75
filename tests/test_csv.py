"""Tests for CSV parsing against Python's csv module. All text and prices, valid or malformed, are synthetic."""

import csv
import io
import random

import pytest

from rulescreen import schemas
from rulescreen.functions import csv_text
from rulescreen.operators import bars
from rulescreen.plans.prices import import_bar_files
from rulescreen.sources.prices import read_bar_lines
from tests.builders import day, make_df, write_lines


def test_parser_matches_python_csv_reader_on_arbitrary_text(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('""",,\r\n\nab é\\ ', k=rng.randrange(16)))
        for _ in range(20_000)
    ]
    texts += ['"' + 'x,""\n' * 25_000 + '",y', ",".join(['"a"'] * 50_000)]
    parse_expr = (
        f"transform({csv_text.records('text')}, record -> {csv_text.fields('record')})"
    )
    for text, records in (
        make_df(spark, zip(texts), "text string")
        .selectExpr("text", parse_expr)
        .collect()
    ):
        assert records == list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ), repr(text)


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        ('20240101 00:00,990,"1,005",985,995,100', (990, None, 985, 995, 100, None)),
        ('"20240101 00:00","1","2","","4","5.0"', (1, 2, None, 4, 5, None)),
        (
            '20240101 00:00,990,995,985,"1,005",100',
            (990, 995, 985, None, 100, "bad_close"),
        ),
        ("20240101 00:00,990,1,005,985,995,100", (*[None] * 5, "field_count")),
        ("20240101 00:00,990,995,985,99", (*[None] * 5, "field_count")),
    ],
)
def test_extra_or_missing_delimiter_does_not_shift_columns(
    spark, tmp_path, record, expected
):
    write_lines(tmp_path / "A.csv", '﻿"Date",open,high,low,close,volume', record)
    validated_df = bars.validate_lines(read_bar_lines(spark, str(tmp_path)))
    assert validated_df.select(*schemas.BAR_FIELDS, "reason").collect() == [expected]


def test_import_quarantines_invalid_records_and_rerun_overwrites_only_its_tickers(
    spark, tmp_path
):
    timestamp = "20240101 00:00"
    records = [
        f"1,first,{timestamp}",
        '2,"cut ""short"',
        f'3,"a,""b""\r\nc",{timestamp}',
        "4,,soon",
        f"-5,,{timestamp}",
    ]
    write_lines(tmp_path / "first" / "aaa.csv", "close,note,date", *records)
    write_lines(tmp_path / "first" / ".DJI.csv", "date,close", "20240102 00:00,6")
    imported_df = import_bar_files(
        spark, f"{tmp_path}/first", f"{tmp_path}/bars", str(tmp_path)
    )
    assert sorted(
        imported_df.select("ticker", "record_no", "note", "close_price").collect()
    ) == [
        (".DJI", 1, None, 6),
        ("AAA", 3, 'a,"b"\r\nc', 3),
    ]
    reasons = {2: "field_count", 4: "bad_date", 5: "bad_close"}
    rejected = sorted(spark.read.parquet(f"{tmp_path}/rejected_records").collect())
    assert rejected == [
        ("aaa.csv", record_no, records[record_no - 1], reason)
        for record_no, reason in reasons.items()
    ]

    write_lines(tmp_path / "second" / "AAA.csv", "date,close", "20240109 00:00,7")
    import_bar_files(spark, f"{tmp_path}/second", f"{tmp_path}/bars", str(tmp_path))
    stored_df = bars.clean_closes(read_bar_lines(spark, f"{tmp_path}/bars"))
    assert sorted(stored_df.collect()) == [(".DJI", day(1), 6), ("AAA", day(8), 7)]
