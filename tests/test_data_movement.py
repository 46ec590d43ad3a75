"""Tests for how jobs materialize, shuffle and distribute data across tasks. All rows and files are synthetic."""

from collections import Counter
from datetime import date

import pytest

from rulescreen import schemas, session
from rulescreen.operators import bars, branches, evaluation, rsi, store_audits
from rulescreen.operators.evaluation import RuleSet, evaluate_rsi
from rulescreen.sources import daily_store, folders
from rulescreen.sources.daily_store import DailyStore
from rulescreen.sources.keyed_csv import write_csv_per_key
from rulescreen.sources.prices import (
    BAR_FILE_COLUMNS,
    read_bar_lines,
    read_bar_records,
    write_bars,
)
from rulescreen.streaming import returns
from rulescreen.streaming.feed import FeedConfig
from tests.builders import (
    make_bar_line,
    make_closes_df,
    day,
    make_df,
    make_random_walk,
    stop,
    write_lines,
    write_table,
)
from tests.compare import assert_same_rows


def spy_on_first_arg(monkeypatch, module, func_name):
    """Patch a module's function and return a list that records the first argument of each call."""
    captured = []
    original = getattr(module, func_name)
    monkeypatch.setattr(
        module,
        func_name,
        lambda first_arg, *args: captured.append(first_arg)
        or original(first_arg, *args),
    )
    return captured


def test_grid_branch_ids_are_not_materialized_per_month(spark, monkeypatch):
    schema = "indicator string, period int, indicator_ticker string, days int, trading_ticker string"
    closes_df = make_closes_df(
        spark, **{"A-B": make_random_walk(40, "a"), "C": make_random_walk(40, "c")}
    )
    evaluated = evaluate_rsi(
        RuleSet.of_grid(make_df(spark, [("rsi", 2, "A-B", 1, "C")], schema)), closes_df
    )
    materialized_dfs = spy_on_first_arg(monkeypatch, evaluation, "materialize")
    columns = "branch", "trade_date", "condition_met", "trade_returns_day"
    assert_same_rows(
        evaluated.daily_by_month().select(*columns), evaluated.daily().select(*columns)
    )
    assert ["branch" in df.schema.simpleString() for df in materialized_dfs] == [False]


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_largest_bar_files_are_read_by_different_tasks(spark, tmp_path):
    for ticker_index in range(128):
        lines = [
            f"{day(offset):%Y%m%d} 00:00,1"
            for offset in range(300 if ticker_index < 8 else 1)
        ]
        write_lines(
            tmp_path / f"ticker=T{ticker_index:03}" / "part-0.csv", "date,close", *lines
        )
    partition_sizes = Counter(
        read_bar_lines(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert partition_sizes.total() == 8 * 300 + 120
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def shuffles_daily_rows(df, capsys):
    return any(
        "Exchange" in line and "trade_date" in line
        for line in get_query_plan(df, capsys).splitlines()
    )


def test_append_totals_counts_dates_without_shuffling_daily_rows(spark, capsys):
    rows = [("a", day(offset), 1, 0, 9.0) for offset in (0, 0, 30, 366)]
    rows += [("a", day(offset), 2, 0, 2.0) for offset in range(30, 70)]
    totals_df = store_audits.append_totals(
        make_df(spark, rows, schemas.DAILY_RETURNS_SCHEMA), run_id=2
    )
    assert not shuffles_daily_rows(totals_df, capsys)
    assert totals_df.collect() == [("a", 4, 40, 42, 80.0)]


def test_merge_finds_affected_files_from_one_row_per_branch_and_file(
    spark, tmp_path, monkeypatch
):
    store = DailyStore(spark, str(tmp_path))
    old_rows = [(branch, day(n), 1, 0, 1.0) for branch in "ab" for n in range(31)]
    store.append(make_df(spark, old_rows, schemas.DAILY_RETURNS_SCHEMA))
    row_counts = []
    mark = daily_store._SupersededRows.mark
    monkeypatch.setattr(
        daily_store._SupersededRows,
        "mark",
        lambda self, df: row_counts.append(df.count()) or mark(self, df),
    )
    store.merge(
        make_df(
            spark, new_rows := [("a", day(9), 2, 1, 2.0)], schemas.DAILY_RETURNS_SCHEMA
        )
    )
    assert sorted(store.read().collect()) == new_rows + old_rows[31:]
    assert row_counts[0] == 2


def make_bars_df(spark, *tickers):
    lines = [
        make_bar_line(n, ticker, day(n), close)
        for ticker in tickers
        for n, close in enumerate(make_random_walk(60, ticker))
    ]
    return bars.clean_bars(make_df(spark, lines, schemas.BAR_LINES_SCHEMA))


def test_daily_changes_are_computed_once_per_history(spark, capsys):
    histories_df = rsi.indicator_histories(make_bars_df(spark, "A"), [2])
    changes_df = histories_df.selectExpr("transform(bars, (b, i) -> pct_change[i])")
    assert (
        max(
            line.count("transform(bars#")
            for line in get_query_plan(changes_df, capsys).splitlines()
        )
        == 1
    )


def test_quoted_csv_files_are_read_in_place_regardless_of_file_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "copy", stop)
    notes = {'"é"': "é", '""': None, '"a,""b"""': 'a,"b"', '"a"b': "ab", '""""': '"'}
    for file_name in ("A.csv", "_B.csv"):
        write_lines(
            tmp_path / file_name, '"close","note"', *(f'"1.5",{note}' for note in notes)
        )
    records_df = read_bar_records(spark, str(tmp_path), ["note"]).select(
        "ticker", "record_no", "close_price", "note"
    )
    expected = [
        (ticker, record_no, 1.5, note)
        for ticker in ("A", "_B")
        for record_no, note in enumerate(notes.values(), 1)
    ]
    assert sorted(records_df.collect()) == expected


def read_partition_contents(base_dir):
    return sorted(
        (path.parent.name, path.read_bytes())
        for path in base_dir.glob("ticker=*/*.csv")
    )


def test_write_bars_overwrites_spark_writer_output_with_identical_contents(
    spark, tmp_path
):
    small_batch_session = session.clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    tickers = ["A", "^X", "A/B", "ÖL", "%41+", "K=V", "", "A B", "\"#'*:?\\{[]}<>|"]
    bars_df = make_bars_df(small_batch_session, *tickers)
    write_csv_per_key(
        session.repartition_by_keys(bars_df, "ticker"),
        str(tmp_path),
        "ticker",
        BAR_FILE_COLUMNS,
    )
    original_contents = read_partition_contents(tmp_path)
    write_bars(bars_df, str(tmp_path))
    assert read_partition_contents(tmp_path) == original_contents
    assert len(list(tmp_path.glob("ticker=*/*"))) == len(tickers)
    assert Counter(
        row.ticker for row in read_bar_lines(spark, str(tmp_path)).collect()
    ) == dict.fromkeys(tickers, 60)


def test_audit_compares_only_months_where_runs_have_overlapping_dates(
    spark, monkeypatch
):
    rows = [("a", day(offset), 1, 0, 1.0) for offset in (0, *range(100))]
    rows += [
        ("a", day(0), 2, 0, 1.0),
        ("a", day(30), 2, 0, None),
        ("a", day(100), 2, 0, 1.0),
        ("b", day(0), 2, 1, 1.0),
    ]
    compared_dfs = spy_on_first_arg(monkeypatch, store_audits, "lookup")
    audit_df = store_audits.audit_runs(
        make_df(spark, rows, schemas.DAILY_RETURNS_SCHEMA)
    )
    assert sorted(audit_df.collect()) == [(1, 101, 1, 1, 2, 1), (2, 4, 2, 0, 0, 0)]
    assert [df.count() for df in compared_dfs] == [31 + 2]


def make_feed(base_dir, name, rows):
    (base_dir / "landing").mkdir(exist_ok=True)
    write_table(
        base_dir / "landing" / f"{name}.parquet", rows, schemas.DAILY_RETURNS_SCHEMA
    )
    return FeedConfig(str(base_dir / "landing"))


def test_stream_writes_micro_batch_without_checkpointing_a_copy(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", stop)
    feed = make_feed(
        tmp_path,
        "first",
        [
            ("a", date(2023, 6, day_of_month), 1, 1, 1.1)
            for day_of_month in range(1, 31)
        ],
    )
    leaders_df = returns.stream_anchor_leaders(spark, feed, f"{tmp_path}/output")
    assert sorted((row.anchor.month, row.branch) for row in leaders_df.collect()) == [
        (7, "a"),
        (8, "a"),
        (9, "a"),
    ]
    assert spark.read.parquet(f"{tmp_path}/output/days").count() == 30


@pytest.mark.parametrize(
    ("last", "scans"),
    [("é", 0), ("z" * 5000, 1)],
    ids=["recorded", "too long to record"],
)
def test_new_files_are_scanned_only_if_footers_lack_min_max_stats(
    spark, tmp_path, monkeypatch, last, scans
):
    store = DailyStore(spark, str(tmp_path))
    scan_calls = spy_on_first_arg(monkeypatch, daily_store, "_file_lines")
    rows = [
        ("a", day(0), 7, 0, 1.0),
        ("m", day(0), 3, 0, 1.0),
        (last, day(1), 5, 0, 1.0),
    ]
    store.append(make_df(spark, rows, schemas.DAILY_RETURNS_SCHEMA))
    assert [file[1:] for file in store.manifest().files.values()] == [
        (202401, "a", last, 3, 7)
    ]
    assert sorted(store.read().collect()) == rows
    assert len(scan_calls) == scans


def evaluate_single_rule(closes_df):
    branch_ids_df = make_df(
        closes_df.sparkSession, [("rsi-2-A->-50-1-B",)], "branch string"
    )
    return evaluate_rsi(
        RuleSet.of_rules(branches.well_formed(branch_ids_df)), closes_df
    )


def test_calendars_with_gaps_are_aligned_without_shuffling_daily_rows(spark, capsys):
    signal = [
        None if offset % 7 == 0 else close
        for offset, close in enumerate(make_random_walk(100, "a"))
    ]
    traded = [
        None if 31 <= offset < 62 else close
        for offset, close in enumerate(make_random_walk(95, "b"))
    ]
    aligned_df = evaluate_single_rule(
        make_closes_df(spark, A=signal, B=traded)
    ).series_days
    assert not shuffles_daily_rows(aligned_df, capsys)
    expected = [
        (day(offset), closes[1])
        for offset, closes in enumerate(zip(signal, traded))
        if None not in closes
    ]
    assert sorted(aligned_df.select("trade_date", "close_price").collect()) == expected
