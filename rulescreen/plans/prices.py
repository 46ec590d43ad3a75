"""Jobs that ingest and refresh price data."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators import bars, branches, freshness, tickers
from rulescreen.operators.keyed import lookup
from rulescreen.operators.payloads import (
    best_per_ticker,
    newest_usable,
    parse_payloads,
    payload_bars,
    rejected_payloads,
)
from rulescreen.schemas import BAR_FIELDS
from rulescreen.session import materialize, meanwhile
from rulescreen.sources.folders import is_partitioned_by
from rulescreen.sources.ledger import read_ledger, write_ledger
from rulescreen.sources.lists import read_branch_list, read_ticker_list
from rulescreen.sources.prices import (
    read_bar_lines,
    read_bar_records,
    read_payloads,
    write_bars,
)
from rulescreen.sources.reports import write_findings


@dataclass(frozen=True)
class PricePaths:
    """Input paths for a price refresh. ``bars`` and ``ledger`` are also outputs."""

    signal_list: str
    traded_list: str
    payloads: str
    bars: str
    ledger: str


def ingest_payloads(
    spark: SparkSession, payloads: str, today: date, output: str
) -> DataFrame:
    """Parse all raw payloads into bars, and quarantine payloads that produce no bars."""
    parsed = materialize(parse_payloads(read_payloads(spark, payloads), today))
    write_findings(
        rejected_payloads(parsed), f"{output}/rejected_payloads", "Unusable payloads"
    )
    return payload_bars(parsed)


def load_bars(spark: SparkSession, prices: str, output: str) -> DataFrame:
    """Validate stored bar lines, quarantine the invalid ones, and return one series per ticker."""
    bar_lines = read_bar_lines(spark, prices)
    write_findings(
        bars.rejected_lines(bar_lines),
        f"{output}/rejected_lines",
        "Bar lines that were set aside",
    )
    return bars.with_daily_change(bars.clean_bars(bar_lines))


def import_prices(
    spark: SparkSession, prices: str, old_ledger: str, bar_folder: str, ledger: str
) -> None:
    """Initialize a bar directory and a ledger from existing bar files or tables."""
    write_bars(bars.clean_bars(read_bar_lines(spark, prices)), bar_folder)
    write_ledger(read_ledger(spark, old_ledger), ledger)


def import_bar_files(
    spark: SparkSession, files: str, bar_folder: str, output: str
) -> DataFrame:
    """Import a directory of spreadsheet-exported ``<TICKER>.csv`` files, overwriting those tickers' stored bars.

    Returns each imported bar with its ``record_no`` and its ``note``, if the file has that column. Records with
    the wrong field count, an invalid date or an invalid close are quarantined verbatim in ``output``.
    """
    records = materialize(read_bar_records(spark, files, ["note"]))
    rejected = bars.rejected_lines(records).select(
        "file_name", "record_no", "record", "reason"
    )
    with meanwhile(
        spark,
        write_findings,
        rejected,
        f"{output}/rejected_records",
        "Bar records that were set aside",
    ):
        imported = materialize(bars.clean_bars(records.drop("file_name", "record")))
        write_bars(imported, bar_folder)
    return imported.select("ticker", "trade_date", "record_no", "note", *BAR_FIELDS)


def find_stale_symbols(
    spark: SparkSession, signal_list: str, traded_list: str, ledger: str, now: datetime
) -> DataFrame:
    """Return the signal and traded symbols that have not been refreshed since the last market close."""
    symbols = tickers.symbol_universe(
        read_ticker_list(spark, signal_list), read_ticker_list(spark, traded_list)
    )
    return freshness.stale_symbols(symbols, read_ledger(spark, ledger), now)


def refresh_prices(
    spark: SparkSession, paths: PricePaths, now: datetime, output: str, waves: int = 1
) -> DataFrame:
    """Overwrite each stale listed ticker's history with its latest valid payload, and return the refreshed tickers.

    ``waves`` is the number of batches. Completed batches are preserved if the refresh is interrupted.
    """
    return reduce(
        DataFrame.unionByName, refresh_in_batches(spark, paths, now, output, waves)
    )


def refresh_in_batches(
    spark: SparkSession, paths: PricePaths, now: datetime, output: str, waves: int
) -> Iterator[DataFrame]:
    """Run a refresh, yielding each batch's ``symbol`` and ``ticker`` once its bars and ledger entries are written."""
    if waves < 1:
        raise ValueError("waves must be at least 1.")
    refresh_plan = plan_refresh(spark, paths, now, output)
    for batch_id in range(waves):
        batch = refresh_plan.where(f"pmod(hash(ticker), {waves}) = {batch_id}")
        apply_refresh(batch, paths, now)
        yield batch.select("symbol", "ticker")


def plan_refresh(
    spark: SparkSession, paths: PricePaths, now: datetime, output: str
) -> DataFrame:
    """Return the stale symbols that have a valid payload, with its ``bars``, and report the rest in ``output``.

    The plan is materialized, so late-arriving payloads are deferred to the next refresh.
    """
    if not is_partitioned_by(spark, paths.ledger, "version"):
        raise ValueError(
            f"{paths.ledger} is not a ledger folder. Import it into one first."
        )
    stale_symbols = materialize(_stale_with_newest_payload(spark, paths, now))
    failed_symbols = stale_symbols.where("reason IS NOT NULL").select(
        "symbol", "last_updated", "reason"
    )
    write_findings(
        failed_symbols,
        f"{output}/failed_symbols",
        "Stale symbols without a usable payload",
    )
    return stale_symbols.where("reason IS NULL")


def planned_bars(refresh_plan: DataFrame) -> DataFrame:
    """Return the bars to write for a ``plan_refresh`` result, with one row per ticker and day."""
    return payload_bars(refresh_plan.where("writes_bars"))


def apply_refresh(refresh_plan: DataFrame, paths: PricePaths, now: datetime) -> None:
    """Apply a ``plan_refresh`` result, in full or for a subset of its tickers.

    Bars are written before the ledger, so after an interruption each symbol is either fully written and
    recorded in the ledger, or still stale and rewritten by the next run.
    """
    write_bars(planned_bars(refresh_plan), paths.bars)
    write_ledger(
        freshness.log_refresh(
            read_ledger(refresh_plan.sparkSession, paths.ledger), refresh_plan, now
        ),
        paths.ledger,
    )


def preview_revisions(
    spark: SparkSession, payloads: str, prices: str, today: date
) -> DataFrame:
    """Return the closes that each ticker's latest valid payload would add, remove or restate."""
    latest_payloads = materialize(
        newest_usable(parse_payloads(read_payloads(spark, payloads), today))
    )
    return freshness.price_revisions(
        bars.clean_closes(read_bar_lines(spark, prices)), payload_bars(latest_payloads)
    )


def branches_to_recompute(
    spark: SparkSession, paths: PricePaths, branch_list: str, now: datetime
) -> DataFrame:
    """Return the RSI rules whose returns a pending refresh will change, with the date to recompute from."""
    new_bars = payload_bars(materialize(_stale_with_newest_payload(spark, paths, now)))
    revisions = freshness.price_revisions(
        bars.clean_closes(read_bar_lines(spark, paths.bars)), new_bars
    )
    rules = branches.listed_rules(read_branch_list(spark, branch_list)).where(
        branches.IS_RSI_RULE
    )
    return freshness.affected_rules(rules, revisions).select(
        "branch", "cause", "recompute_from"
    )


def _stale_with_newest_payload(
    spark: SparkSession, paths: PricePaths, now: datetime
) -> DataFrame:
    """Return each stale symbol with the ``bars`` of its latest valid payload, or a ``reason`` if it has none.

    Only payloads for stale symbols are parsed.
    """
    stale_symbols = find_stale_symbols(
        spark, paths.signal_list, paths.traded_list, paths.ledger, now
    ).select(
        "*",
        # Distinct non-ASCII lowercase symbols can map to the same uppercase ticker.
        *aliased_exprs(
            ticker="upper(symbol)",
            writes_bars="symbol = min(symbol) OVER (PARTITION BY upper(symbol))",
        ),
    )
    raw_payloads = read_payloads(spark, paths.payloads).withColumn(
        "ticker", F.upper("symbol")
    )
    matched_payloads = lookup(
        raw_payloads, stale_symbols.select("ticker"), ["ticker"], "left_semi"
    ).drop("ticker")
    joined = stale_symbols.join(
        best_per_ticker(parse_payloads(matched_payloads, now.date())), "ticker", "left"
    )
    return joined.withColumn(
        "reason", F.expr("if(payload_id IS NULL, 'no_payload', reason)")
    )
