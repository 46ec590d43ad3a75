"""Read vendor payloads, and read and write price bar files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rulescreen import schemas
from rulescreen.functions import csv_text
from rulescreen.functions.dates import format_bar_date
from rulescreen.functions.numeric import truncate_to_bigint
from rulescreen.functions.sql import evaluate_once, aliased_exprs
from rulescreen.session import repartition_by_keys
from rulescreen.sources.folders import (
    is_partitioned_by,
    is_parquet_table,
    read_table,
    list_visible_names,
)
from rulescreen.sources.keyed_csv import read_csv_per_key, write_unquoted_csv_per_key
from rulescreen.sources.plain_files import read_files

# Maps each column in a bar file's header to its source expression.
BAR_FILE_COLUMNS = {
    "date": format_bar_date("trade_date"),
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}
_PRICE_COLUMNS = ("open", "high", "low", "close")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet landing table of vendor responses, with one row per request."""
    return read_table(spark, path, schemas.PAYLOADS_SCHEMA)


def read_ticker_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``csv_text`` of each file. A file in ``ticker=X`` is reported as ``X.csv``."""
    if not next(list_visible_names(spark, folder), "").startswith("ticker="):
        files_df = read_files(spark, folder, ".csv", with_hidden=True)
        return files_df.select(
            "file_name", *aliased_exprs(csv_text="make_valid_utf8(string(content))")
        )
    return read_csv_per_key(spark, folder, "ticker").select(
        *aliased_exprs(file_name="concat(ticker, '.csv')"), "csv_text"
    )


def read_bar_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unvalidated bar lines from a Parquet table, or from a CSV directory via ``read_bar_records``."""
    if is_parquet_table(path):
        return read_table(spark, path, schemas.BAR_LINES_SCHEMA)
    return read_bar_records(spark, path).drop("file_name", "record_no", "record")


def read_bar_records(
    spark: SparkSession, folder: str, text_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse bar lines from ``write_bars`` output or a flat directory of ``<TICKER>.csv`` files, quoted or unquoted.

    Each row includes its ``file_name``, its ``record_no`` (1-based, excluding the header), the raw ``record`` and any
    extra ``text_columns``. Columns are resolved case-insensitively from each file's header, in any order. Empty fields
    and missing columns become null, so a file without dates or closes yields only invalid lines. A record whose field
    count differs from the header's is flagged ``is_ragged`` and has null values, as they cannot be mapped to columns.
    """
    header_expr = (
        f"transform({csv_text.fields('lower(get(records, 0))')}, name -> trim(name))"
    )
    columns = [*BAR_FILE_COLUMNS, *text_columns]
    index_exprs = {
        f"{name}_place": f"int(array_position(header, '{name}')) - 1"
        for name in columns
    }
    field_exprs = {
        f"{name}_field": csv_text.unquote_field(f"get(fields, {name}_place)")
        for name in columns
    }
    value_exprs = aliased_exprs(
        date_text="nullif(date_field, '')",
        **{
            BAR_FILE_COLUMNS[name]: f"try_cast({name}_field AS double)"
            for name in _PRICE_COLUMNS
        },
        volume=truncate_to_bigint("volume_field"),
        **{name: f"nullif({name}_field, '')" for name in text_columns},
    )
    lineage_exprs = aliased_exprs(
        # Different spellings of a ticker are separate files, so use the file name's hash as a tiebreaker.
        line_no="shiftleft(bigint(record_no), 32) + crc32(file_name)",
        ticker="left(file_name, length(file_name) - length('.csv'))",
        record_no="bigint(record_no)",
    )
    return (
        read_ticker_files(spark, folder)
        .where(f"file_name <> '{schemas.LEDGER_FILE}'")
        .select("file_name", evaluate_once(records=csv_text.records("csv_text")))
        .select("*", evaluate_once(header=header_expr))
        .select(
            "file_name", "records", evaluate_once(width="size(header)", **index_exprs)
        )
        .selectExpr(
            "file_name",
            "width",
            *index_exprs,
            "posexplode(records) AS (record_no, record)",
        )
        .where("record_no > 0")
        .select("*", *aliased_exprs(raw=csv_text.split_raw_fields("record")))
        .select(
            "*",
            *aliased_exprs(
                fields="if(size(raw) = width, raw, NULL)",
                is_ragged="size(raw) <> width",
            ),
        )
        .select(
            "file_name",
            "record_no",
            "record",
            "is_ragged",
            *aliased_exprs(**field_exprs),
        )
        .select(*lineage_exprs, *value_exprs, "is_ragged", "file_name", "record")
    )


def write_bars(bars_df: DataFrame, folder: str) -> None:
    """Overwrite the full history of each ticker in ``bars_df``, leaving other tickers' files untouched."""
    if not is_partitioned_by(bars_df.sparkSession, folder, "ticker"):
        raise ValueError(
            f"{folder} holds other files than ticker folders. Import them into a new bar folder first."
        )
    write_unquoted_csv_per_key(
        repartition_by_keys(bars_df, "ticker"), folder, "ticker", BAR_FILE_COLUMNS
    )
