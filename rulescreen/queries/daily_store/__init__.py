"""Queries over the stored daily returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rulescreen.functions.dates import month_label
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators import branches, curves, daily, similarity, store_audits
from rulescreen.plans import list_edits, loading, stores
from rulescreen.queries.tables import Tables
from rulescreen.session import new_scratch_dir
from rulescreen.settings import AnchorWindows
from rulescreen.sources.daily_store import DailyStore

# The last anchor of the default walk-forward, with an exact 90-day lookback and 30-day forward window.
LATEST_WINDOWS = AnchorWindows(
    anchor=date(2023, 12, 1),
    back_start=date(2023, 9, 2),
    forward_end=date(2023, 12, 31),
)


def compact_daily_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted store with one valid return factor per rule and day, and return its rows."""
    returns_path = Tables(spark, data_dir).path("daily_returns")
    return stores.compact_daily_store(
        spark, returns_path, new_scratch_dir(spark, "compacted")
    )


def scan_returns_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listed branches' rows within ``LATEST_WINDOWS`` from a daily store, using file pruning."""
    tables = Tables(spark, data_dir)
    store_path = new_scratch_dir(spark, "daily-store")
    stores.import_daily_store(spark, tables.path("daily_returns"), store_path)
    date_range = LATEST_WINDOWS.back_start, LATEST_WINDOWS.forward_end
    filtered_returns = DailyStore(spark, store_path).read(
        date_range, branches.listed_ids(tables.read("branch_list"))
    )
    return daily.with_side(filtered_returns, LATEST_WINDOWS)


def concurrent_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs in two batches with two concurrent writers, then summarize the Parquet files by rule and month."""
    store_path = new_scratch_dir(spark, "daily-store")
    loading.load_runs(
        spark,
        Tables(spark, data_dir).path("daily_returns"),
        store_path,
        waves=2,
        writers=2,
    )
    return store_audits.summarize_months(
        DailyStore(spark, store_path).read_as_plain_parquet()
    )


def rule_fact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-history metrics for each listed rule, looked up through the file index of a store of all rules."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_dir(spark, "fact-sheets")
    stores.compact_daily_store(
        spark, tables.path("daily_returns"), f"{output_dir}/store"
    )
    return stores.write_fact_sheets(
        spark, f"{output_dir}/store", tables.path("branch_list"), output_dir
    )


def export_branch_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history of the latest walk-forward winners to one CSV file per rule, and return the rows."""
    returns_path = Tables(spark, data_dir).path("daily_returns")
    return stores.export_winner_histories(
        spark, returns_path, new_scratch_dir(spark, "export")
    )


def audit_store_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each evaluator run for rows that are duplicated, superseded or in conflict with later runs."""
    return store_audits.audit_runs(Tables(spark, data_dir).read("daily_returns"))


def approx_active_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of stored and triggered rules per month, per year and overall."""
    return store_audits.estimate_active_branches(
        Tables(spark, data_dir).read("daily_returns")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of daily return factors per month, across all rules that were in the market."""
    return store_audits.approx_factor_quantiles(
        _read_compacted_returns(spark, data_dir)
    )


def equity_drawdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equity curve, running peak and drawdown of each stored rule."""
    return curves.equity_curves(_read_compacted_returns(spark, data_dir))


def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored rule's holding periods, with entry, exit and return."""
    return curves.compute_holding_periods(_read_compacted_returns(spark, data_dir))


def transaction_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored rule's net growth at several per-order transaction costs, and its break-even cost."""
    return curves.cost_sweep(_read_compacted_returns(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored rule's drawdown episodes, with depth, duration and recovery date."""
    return curves.drawdown_episodes(equity_drawdown_curve(spark, data_dir))


def duplicate_signal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rules that behave identically so that rankings can deduplicate them."""
    return similarity.find_duplicate_groups(_read_compacted_returns(spark, data_dir))


def signal_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticker pair's rules into connected components, linking rules with nearly identical signal days."""
    return similarity.find_signal_families(_read_compacted_returns(spark, data_dir))


def nearest_twin_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a near-duplicate of each rule: same traded ticker, almost the same signal days, different signal ticker."""
    return similarity.find_near_duplicates(_read_compacted_returns(spark, data_dir))


def _read_compacted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.compact(Tables(spark, data_dir).read("daily_returns"))
