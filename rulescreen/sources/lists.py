"""Readers and writers for manually maintained inputs: ticker lists, indicator ranges and branch lists."""

from pyspark.sql import DataFrame, SparkSession

from rulescreen import schemas
from rulescreen.functions.sql import aliased_exprs
from rulescreen.sources.folders import (
    LOSSLESS_CSV_READ_OPTIONS,
    LOSSLESS_CSV_WRITE_OPTIONS,
    is_parquet_table,
    read_table,
)
from rulescreen.sources.reports import to_single_sorted_partition

# Line numbers increase monotonically within each file and across numbered part files, but are not consecutive.
_PART_NO_EXPR = "coalesce(try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)') AS bigint), 0)"
_LINE_NO_EXPR = f"shiftleft({_PART_NO_EXPR}, 48) + monotonically_increasing_id()"


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one ticker per line, without normalizing the values."""
    if is_parquet_table(path):
        return read_table(spark, path, schemas.TICKER_LINES_SCHEMA)
    return spark.read.text(path).select(
        *aliased_exprs(line_no=_LINE_NO_EXPR, ticker="value")
    )


def read_branch_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory of files with one branch ID per line, without normalizing the values."""
    if is_parquet_table(path):
        return read_table(spark, path, schemas.BRANCH_LINES_SCHEMA)
    return spark.read.text(path).select(
        *aliased_exprs(line_no=_LINE_NO_EXPR, branch="value")
    )


def read_indicator_spec(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, mapping columns by position to indicator name, first period and last period."""
    if is_parquet_table(path):
        return read_table(spark, path, schemas.INDICATOR_SPEC_SCHEMA)
    raw_df = spark.read.csv(
        path, "name string, first string, last string", **LOSSLESS_CSV_READ_OPTIONS
    )
    return raw_df.select(
        *aliased_exprs(
            line_no=_LINE_NO_EXPR,
            indicator_name="name",
            period_begin="try_cast(first AS int)",
            period_end="try_cast(last AS int)",
        )
    )


def write_ticker_list(lines: DataFrame, folder: str) -> None:
    """Overwrite a ticker list with the given lines, ordered by ``line_no``."""
    sanitized_df = lines.orderBy("line_no").selectExpr(
        r"translate(ticker, '\r\n', '  ')"
    )
    sanitized_df.write.mode("overwrite").text(folder)


def write_indicator_spec(spec_df: DataFrame, folder: str) -> None:
    """Overwrite an indicator range file with the given rows, ordered by ``line_no``."""
    to_single_sorted_partition(spec_df, "line_no").drop("line_no").write.mode(
        "overwrite"
    ).csv(folder, **LOSSLESS_CSV_WRITE_OPTIONS)


def write_branch_list(branches_df: DataFrame, folder: str) -> None:
    """Overwrite a branch list with the given IDs, one per line."""
    branches_df.select("branch").write.mode("overwrite").text(folder)
