"""Builders for small test inputs. All tickers, prices and returns are synthetic."""

import json
import random
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen import schemas
from rulescreen.sources import disposal

INF, NAN = float("inf"), float("nan")
CLOSES_SCHEMA = "ticker string, trade_date date, close_price double"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(path: Path, rows: Iterable[tuple], schema: str) -> str:
    """Write tuples to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_lines(path: Path, *lines: str) -> str:
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def read_lines(directory: Path, pattern: str = "*.csv") -> list[str]:
    """Read the lines of the only non-hidden file in the directory that matches the pattern."""
    (path,) = (
        candidate
        for candidate in directory.glob(pattern)
        if not candidate.name.startswith(".")
    )
    return path.read_text(encoding="utf-8").splitlines()


def list_dir_names(directory: Path) -> list[str]:
    """Return the sorted names of a directory's entries, including hidden ones."""
    return sorted(path.name for path in directory.iterdir())


def day(number: int) -> date:
    """Return the date ``number`` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(number)


def make_closes_df(spark: SparkSession, **series: Sequence[float | None]) -> DataFrame:
    """Build a DataFrame of clean closing prices on consecutive days; None skips a day."""
    rows = [
        (ticker, day(offset), float(close))
        for ticker, closes in series.items()
        for offset, close in enumerate(closes)
        if close is not None
    ]
    return make_df(spark, rows, CLOSES_SCHEMA)


def make_branch_list_df(spark: SparkSession, *branch_ids: str) -> DataFrame:
    """Build a branch list DataFrame with one numbered line per ID."""
    return make_df(spark, enumerate(branch_ids), schemas.BRANCH_LINES_SCHEMA)


def make_bar_line(
    line_no: int, ticker: str, trade_date: date, close: float | None
) -> tuple:
    """Build a stored price bar row with the given close and placeholder open, high, low and volume."""
    return line_no, ticker, f"{trade_date:%Y%m%d} 00:00", 1.0, 2.0, 0.5, close, 100


def make_payload_body(closes: dict[date, float]) -> str:
    """Build a vendor JSON response with the given adjusted closes, newest first."""
    bars = [
        {
            "date": str(trade_date),
            "open": 1.5,
            "high": 2,
            "low": 1,
            "close": 99,
            "adjClose": close,
            "volume": 300,
        }
        for trade_date, close in sorted(closes.items(), reverse=True)
    ]
    return json.dumps({"symbol": "IGNORED", "historical": bars})


def make_random_walk(count: int, seed: object) -> list[float]:
    """Generate a random walk of closing prices, rounded to cents."""
    rng, closes = random.Random(str(seed)), [50.0]
    while len(closes) < count:
        closes.append(round(closes[-1] * (1 + rng.gauss(0.004, 0.03)), 2))
    return closes


def stop(*_arguments: object, **_keywords: object) -> None:
    """Raise InterruptedError. Patch this over a step to simulate a job being interrupted there."""
    raise InterruptedError


def inject_before_first_call(
    monkeypatch: pytest.MonkeyPatch,
    target_class: type,
    method_name: str,
    callback: Callable,
) -> None:
    """Run a callback just before the first call to a method, to simulate a concurrent job."""
    original = getattr(target_class, method_name)

    def wrapper(*args: object, **kwargs: object) -> object:
        monkeypatch.setattr(target_class, method_name, original)
        callback()
        return original(*args, **kwargs)

    monkeypatch.setattr(target_class, method_name, wrapper)


def simulate_new_run(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat everything written so far as the output of a previous run."""
    monkeypatch.setattr(disposal, "_own_marks", set())


def inject_post_shuffle_failure(df: DataFrame) -> DataFrame:
    """Replace the first column with an expression that raises an error after the final shuffle."""
    failing_col = F.when(
        F.spark_partition_id() >= 0, F.raise_error("made-up failure")
    ).otherwise(df[0])
    return df.repartition(2).withColumn(df.columns[0], failing_col)
