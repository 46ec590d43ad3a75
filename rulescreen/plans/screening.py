"""Jobs that screen rules on a single back window and report the winners' performance in a forward window."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.functions.sql import typed_literal, aliased_exprs
from rulescreen.operators import bars
from rulescreen.operators.branches import IS_RSI_RULE
from rulescreen.operators.daily import monthly_metrics
from rulescreen.operators.evaluation import SERIES_FIELDS, RuleSet, evaluate_indicators
from rulescreen.operators.grid import rsi_periods
from rulescreen.operators.grid_screen import grid_split_metrics
from rulescreen.operators.indicator_files import indicator_values
from rulescreen.operators.split import (
    GROSS_FOOTERS,
    cagr_report,
    gross_report,
    split_metrics,
    survivorship_report,
)
from rulescreen.plans.grid import (
    GridPaths,
    read_grid,
    record_failed_series,
    record_grid_failures,
)
from rulescreen.plans.indicators import store_indicators
from rulescreen.session import materialize, meanwhile
from rulescreen.settings import CAGR_SPLIT, GROSS_SPLIT, RSI_PERIODS, SplitConfig
from rulescreen.sources.indicators import read_indicator_files
from rulescreen.sources.lists import read_indicator_spec, read_ticker_list
from rulescreen.sources.monthly_store import monthly_store, read_cells, read_shard_rows
from rulescreen.sources.prices import read_bar_lines
from rulescreen.sources.reports import write_csv_report

log = logging.getLogger(__name__)


def back_forward_report(
    spark: SparkSession, shards: str, output: str, split: SplitConfig = CAGR_SPLIT
) -> DataFrame:
    """Screen and rank all stored rules by back CAGR, and report the winners' metrics in both windows."""
    metrics = split_metrics(read_cells(spark, shards), split)
    return _write_ranked_report(
        cagr_report(metrics, split), split, report_path(output, split)
    )


def back_forward_gross(
    spark: SparkSession, shards: str, output: str, split: SplitConfig = GROSS_SPLIT
) -> DataFrame:
    """Rank all stored rules by compounded back return, and report the winners' returns in both windows."""
    report = gross_report(read_cells(spark, shards, gross_suffices=True), split)
    return _write_ranked_report(
        report, split, f"{output}/gross_{_format_split_label(split)}"
    )


def back_forward_filled(
    spark: SparkSession, shards: str, output: str, split: SplitConfig = CAGR_SPLIT
) -> DataFrame:
    """Write the back/forward report with missing months treated as idle, plus each winner's strict-report rank."""
    report = materialize(survivorship_report(read_shard_rows(spark, shards), split))
    return _write_ranked_report(report, split, f"{report_path(output, split)}_filled")


def screen_full_grid(
    spark: SparkSession,
    lists: GridPaths,
    prices: str,
    output: str,
    split: SplitConfig = CAGR_SPLIT,
) -> DataFrame:
    """Build the full RSI grid's back/forward report directly from the bars, ticker lists and indicator spec."""
    bar_lines = read_bar_lines(spark, prices)
    with meanwhile(spark, materialize, bars.clean_closes(bar_lines)) as closes_future:
        series = materialize(read_grid(spark, lists, bar_lines).series())
    with meanwhile(spark, record_grid_failures, series, closes_future.result(), output):
        metrics = grid_split_metrics(
            series.where(IS_RSI_RULE), closes_future.result(), split
        )
        return _write_ranked_report(
            cagr_report(metrics, split), split, report_path(output, split)
        )


def screen_all_indicators(
    spark: SparkSession,
    lists: GridPaths,
    prices: str,
    indicators: str,
    store: str,
    output: str,
    split: SplitConfig = CAGR_SPLIT,
) -> DataFrame:
    """Evaluate the full grid on RSI and external ``indicators``, write a monthly store, and report on it.

    The grid's RSI is first written to ``output/indicators``, so every series is read from a file by column name.
    """
    bar_lines = read_bar_lines(spark, prices)
    clean_bars = materialize(bars.clean_bars(bar_lines))
    grid = read_grid(spark, lists, bar_lines)
    periods = (
        rsi_periods(read_indicator_spec(spark, lists.indicator_spec)) or RSI_PERIODS[:1]
    )
    store_indicators(
        read_ticker_list(spark, lists.signal_list), clean_bars, output, periods
    )
    computed_values = indicator_values(
        read_indicator_files(spark, f"{output}/indicators")
    )
    external_values = indicator_values(read_indicator_files(spark, indicators))
    # An earlier run may have left stale files for tickers that no longer have bars.
    rsi_values = computed_values.where(IS_RSI_RULE).join(
        clean_bars.select("ticker").distinct(), "ticker", "left_semi"
    )
    all_values = rsi_values.unionByName(external_values.where(f"NOT {IS_RSI_RULE}"))

    rule_set = RuleSet.of_grid(grid.series())
    evaluation = evaluate_indicators(rule_set, all_values, clean_bars).materialized()
    failed_series = rule_set.series.join(
        evaluation.evaluated_series().select("series_id"), "series_id", "left_anti"
    )
    failure_reasons = failed_series.select(
        *SERIES_FIELDS, *aliased_exprs(reason="'no_series_on_traded_dates'")
    )
    with meanwhile(spark, record_failed_series, failure_reasons, output):
        # Cells are produced series by series, so each branch is contiguous within one file without a global sort.
        monthly_store(spark, store).replace(
            monthly_metrics(evaluation.rule_months()).drop("series_id", "trading_days")
        )
    monthly_store(spark, store).expire()

    report = cagr_report(split_metrics(read_cells(spark, store), split), split)
    indicator_cols = aliased_exprs(
        indicator="if(rank IS NULL, NULL, substring_index(branch, '-', 1))"
    )
    return _write_ranked_report(
        report.select("branch", *indicator_cols, *report.columns[1:]),
        split,
        report_path(output, split),
    )


def report_path(output: str, split: SplitConfig) -> str:
    """Return a split's report path. It encodes all parameters, so different splits do not overwrite each other."""
    return f"{output}/report_{_format_split_label(split)}_min_cagr_{split.min_cagr:g}_min_dim_{split.min_days_in_market:g}"


def _format_split_label(split: SplitConfig) -> str:
    return f"{split.back_start}_{split.back_end}_{split.forward_start}_{split.forward_end}_top_{split.top_n}"


def _write_ranked_report(report: DataFrame, split: SplitConfig, path: str) -> DataFrame:
    """Write a report in rank order with its footer rows last."""
    if split.overlaps:
        log.warning(
            "The back and forward windows overlap, so the forward figures are partly in sample."
        )
    footer_order = F.expr(
        f"array_position({typed_literal(list(GROSS_FOOTERS), 'array<string>')}, branch)"
    )
    write_csv_report(report, path, F.asc_nulls_last("rank"), footer_order)
    return report
