"""Tests for file layouts and lossless round trips."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from rulescreen import schemas
from rulescreen.operators import bars
from rulescreen.plans.prices import load_bars
from rulescreen.plans.screening import back_forward_gross, back_forward_report
from rulescreen.plans.stores import export_wide_shards
from rulescreen.sources.prices import read_bar_lines, write_bars
from tests.builders import make_bar_line, day, make_df, read_lines, write_lines

BAR_HEADER = "date,open,high,low,close,volume"


def test_write_bars_overwrites_only_given_ticker_partitions(spark, tmp_path):
    def clean_and_write(*lines):
        write_bars(
            bars.clean_bars(make_df(spark, lines, schemas.BAR_LINES_SCHEMA)),
            str(tmp_path),
        )

    clean_and_write(
        make_bar_line(1, "AAA", day(5), 1.0), make_bar_line(2, "BBB", day(0), 2.0)
    )
    bbb_files_before = set((tmp_path / "ticker=BBB").iterdir())
    clean_and_write(
        make_bar_line(1, "AAA", day(1), 4.0), make_bar_line(2, "AAA", day(0), 3.0)
    )
    assert read_lines(tmp_path / "ticker=AAA") == [
        BAR_HEADER,
        "20240101 00:00,1.0,2.0,0.5,3.0,100",
        "20240102 00:00,1.0,2.0,0.5,4.0,100",
    ]
    assert set((tmp_path / "ticker=BBB").iterdir()) == bbb_files_before


@pytest.mark.parametrize("read", [read_bar_lines])
def test_missing_input_path_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "missing"))


def test_load_bars_maps_columns_by_header_and_quarantines_invalid_lines(
    spark, tmp_path
):
    write_lines(
        tmp_path / "bars" / "A.csv",
        "date,close,open,high,low,volume",
        "20240101 00:00,4,1,2,3,5",
    )
    write_lines(
        tmp_path / "bars" / "B.csv",
        "\ufeffClose,extra, Date\r",
        '7,x,"20240101 00:00"\r',
        "8,x,tomorrow\r",
    )
    write_lines(tmp_path / "bars" / "C.csv", "date,price", "20240101 00:00,9")
    valid_df = load_bars(spark, str(tmp_path / "bars"), str(tmp_path)).select(
        "ticker", *schemas.BAR_FIELDS
    )
    assert sorted(valid_df.collect()) == [
        ("A", 1, 2, 3, 4, 5),
        ("B", None, None, None, 7, None),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines")).select(
        "ticker", "date_text", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        ("B", "tomorrow", "bad_date"),
        ("C", "20240101 00:00", "bad_close"),
    ]
