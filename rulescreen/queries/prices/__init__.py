"""Queries for price payloads, bars and data freshness."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rulescreen.functions.dates import month_label, truncate_to_month
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators import bars, tickers
from rulescreen.plans import prices
from rulescreen.queries.tables import AS_OF, Tables
from rulescreen.schemas import BAR_FIELDS
from rulescreen.session import as_table, new_scratch_dir
from rulescreen.sources.daily_store import DailyStore
from rulescreen.sources.prices import read_bar_lines


def ingest_price_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed payloads into adjusted daily bars within the 25-year horizon."""
    payloads_path = Tables(spark, data_dir).path("price_payloads")
    return prices.ingest_payloads(
        spark, payloads_path, AS_OF.date(), new_scratch_dir(spark, "ingest")
    )


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct signal and traded symbols to fetch from the vendor."""
    tables = Tables(spark, data_dir)
    return tickers.symbol_universe(
        tables.read("signal_tickers"), tables.read("traded_tickers")
    )


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal and traded symbols whose prices have not been refreshed since the last market close."""
    paths = Tables(spark, data_dir).price_paths()
    return prices.find_stale_symbols(
        spark, paths.signal_list, paths.traded_list, paths.ledger, AS_OF
    )


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated, chronological series per ticker, with daily price changes."""
    return prices.load_bars(
        spark,
        Tables(spark, data_dir).path("price_bars"),
        new_scratch_dir(spark, "bars"),
    )


def scan_ticker_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars to one CSV file per ticker and read back the valid rows."""
    return _read_stored_bars(
        spark,
        _import_price_tables(Tables(spark, data_dir), new_scratch_dir(spark, "bars")),
    )


def available_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers are listed, which have a data file, and how much valid history each has."""
    tables = Tables(spark, data_dir)
    return tickers.ticker_availability(
        tables.read("signal_tickers"),
        tables.read("traded_tickers"),
        tables.read("price_bars"),
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-ticker data quality issues that would distort indicators and returns."""
    return bars.build_quality_report(Tables(spark, data_dir).read("price_bars"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-day price spikes that revert immediately. These pass validation but are almost always data errors."""
    return bars.detect_price_spikes(Tables(spark, data_dir).closes())


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the closing prices that each ticker's latest valid payload would insert, delete or update."""
    paths = Tables(spark, data_dir).price_paths()
    return prices.preview_revisions(spark, paths.payloads, paths.bars, AS_OF.date())


def branches_to_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed rules invalidated by a price refresh, with the date to recompute from."""
    tables = Tables(spark, data_dir)
    return prices.branches_to_recompute(
        spark, tables.price_paths(), tables.path("branch_list"), AS_OF
    )


def refresh_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a price refresh and return the stored bars, flagging the refreshed tickers."""
    output_dir = new_scratch_dir(spark, "refresh")
    paths = _import_price_tables(Tables(spark, data_dir), output_dir)
    refreshed_df = prices.refresh_prices(spark, paths, AS_OF, output_dir)
    return _mark_refreshed(_read_stored_bars(spark, paths), refreshed_df, "ticker")


def _import_price_tables(tables: Tables, output_dir: str) -> prices.PricePaths:
    """Copy the stored bars and ledger to directories that a refresh can safely modify."""
    source = tables.price_paths()
    target = replace(source, bars=f"{output_dir}/bars", ledger=f"{output_dir}/ledger")
    prices.import_prices(
        tables.spark, source.bars, source.ledger, target.bars, target.ledger
    )
    return target


def _read_stored_bars(spark: SparkSession, paths: prices.PricePaths) -> DataFrame:
    return bars.filter_valid_lines(read_bar_lines(spark, paths.bars)).select(
        "ticker", "trade_date", *BAR_FIELDS
    )


def _mark_refreshed(df: DataFrame, refreshed_df: DataFrame, join_key: str) -> DataFrame:
    # Materialize the flags so that Spark knows how small they are before it shuffles the other side of the join.
    refresh_flags = as_table(
        refreshed_df.select(join_key, *aliased_exprs(refreshed="true")).distinct()
    )
    return df.join(refresh_flags, join_key, "left").fillna({"refreshed": False})
