"""Jobs that operate on the full rule grid."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rulescreen.operators import branches, tickers
from rulescreen.operators.grid import RULES_PER_SERIES, Grid, grid_rules, with_variants
from rulescreen.session import materialize, meanwhile, force_repartition
from rulescreen.sources.lists import (
    read_indicator_spec,
    read_ticker_list,
    write_branch_list,
    write_indicator_spec,
    write_ticker_list,
)
from rulescreen.sources.prices import read_bar_lines
from rulescreen.sources.reports import write_findings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GridPaths:
    """Paths to the three manually maintained files that define the grid."""

    signal_list: str
    traded_list: str
    indicator_spec: str


def read_grid(spark: SparkSession, lists: GridPaths, bar_lines: DataFrame) -> Grid:
    """Build the grid for the listed tickers that appear in ``bar_lines``."""
    return Grid.from_lists(
        read_ticker_list(spark, lists.signal_list),
        read_ticker_list(spark, lists.traded_list),
        read_indicator_spec(spark, lists.indicator_spec),
        tickers.stored_tickers(bar_lines),
    )


def export_lists(spark: SparkSession, lists: GridPaths, output: str) -> GridPaths:
    """Export the ticker list and indicator spec tables as editable files, and return their paths."""
    export_paths = GridPaths(
        f"{output}/signal_list", f"{output}/traded_list", f"{output}/indicator_spec"
    )
    with (
        meanwhile(
            spark,
            write_ticker_list,
            read_ticker_list(spark, lists.signal_list),
            export_paths.signal_list,
        ),
        meanwhile(
            spark,
            write_ticker_list,
            read_ticker_list(spark, lists.traded_list),
            export_paths.traded_list,
        ),
    ):
        write_indicator_spec(
            read_indicator_spec(spark, lists.indicator_spec),
            export_paths.indicator_spec,
        )
    return export_paths


def generate_branches(
    spark: SparkSession, lists: GridPaths, prices: str, output: str
) -> DataFrame:
    """Generate all grid rules that have price data, and write their ids to ``output/branches``."""
    return write_grid(
        materialize(read_grid(spark, lists, read_bar_lines(spark, prices)).series()),
        output,
    )


def write_grid(series: DataFrame, output: str) -> DataFrame:
    """Write the ids of all rules for the given grid series, log the count, and return the rules."""
    rules = grid_rules(series)
    write_branch_list(rules, f"{output}/branches")
    log.info(
        "Generated %d branches in %s/branches",
        series.count() * RULES_PER_SERIES,
        output,
    )
    return rules


def record_grid_failures(series: DataFrame, closes: DataFrame, output: str) -> None:
    """Find the grid series that cannot be evaluated, and report their rules with the failure reason."""
    record_failed_series(
        branches.with_failure_reason(series, closes).where("reason IS NOT NULL"), output
    )


def record_failed_series(series: DataFrame, output: str) -> None:
    """Report all rules of the given failed series, which must have a ``reason`` column."""
    failed_rules = with_variants(force_repartition(series, *series.columns))
    write_findings(
        failed_rules.select("branch", "reason"),
        f"{output}/failed_branches",
        "Branches that cannot be evaluated",
    )
