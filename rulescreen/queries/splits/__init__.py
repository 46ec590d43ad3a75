"""Queries that select rules on a lookback window of months and evaluate them on a forward window."""

from pyspark.sql import DataFrame, SparkSession

from rulescreen.operators import correlation, neighbors, split, split_studies
from rulescreen.plans import screening
from rulescreen.queries.tables import Tables
from rulescreen.session import new_scratch_dir
from rulescreen.settings import CAGR_SPLIT, GROSS_SPLIT, SplitConfig

# Most external indicators have only a short, recent history.
RECENT_SPLIT = SplitConfig("2024-01", "2024-03", "2024-04", "2024-06")


def back_forward_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: screen and rank all stored rules on the lookback window and add their forward results."""
    shards_path = Tables(spark, data_dir).path("monthly_shards")
    return screening.back_forward_report(
        spark, shards_path, new_scratch_dir(spark, "report")
    )


def back_forward_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored rules by compounded lookback return, with their forward return and annualized footer rows."""
    shards_path = Tables(spark, data_dir).path("monthly_shards")
    return screening.back_forward_gross(
        spark, shards_path, new_scratch_dir(spark, "report")
    )


def screen_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report for the full RSI grid from the price bars in a single job."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_dir(spark, "report")
    return screening.screen_full_grid(
        spark, tables.grid_paths(), tables.path("price_bars"), output_dir
    )


def screen_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report on ``RECENT_SPLIT`` for the full grid, ranking RSI and external indicators together."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_dir(spark, "report")
    paths = (
        tables.path("price_bars"),
        tables.path("indicator_files"),
        f"{output_dir}/store",
        output_dir,
    )
    return screening.screen_all_indicators(
        spark, tables.grid_paths(), *paths, RECENT_SPLIT
    )


def survivorship_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report with missing months treated as inactive, to show winners that the strict report excludes."""
    shards_path = Tables(spark, data_dir).path("monthly_shards")
    return screening.back_forward_filled(
        spark, shards_path, new_scratch_dir(spark, "report")
    )


def complete_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report's metrics for rules with a complete lookback window, before screening or the top-N limit."""
    return Tables(spark, data_dir).split_metrics().drop("back_returns")


def metrics_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross report's compounded lookback and forward returns for each rule, before the top-N limit."""
    return split.period_returns(Tables(spark, data_dir).cells(), GROSS_SPLIT)


def rolling_split_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the main screening for each year to check whether its winners remain profitable."""
    return split_studies.rolling_splits(Tables(spark, data_dir).cells(), CAGR_SPLIT)


def screen_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward performance of the main split's winners across top-N limits and minimum thresholds."""
    return split_studies.screen_sweep(Tables(spark, data_dir).split_metrics())


def decile_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward results by lookback CAGR decile to expose overfitting."""
    return split_studies.decile_outcomes(Tables(spark, data_dir).split_metrics())


def overfitting_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-sample rank of the best in-sample rule for each of 70 half-splits of the lookback window."""
    return split_studies.overfitting_trials(Tables(spark, data_dir).split_metrics())


def best_branch_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best screened rule per ticker pair, so that one pair's near-duplicates do not dominate a report."""
    return split_studies.best_per_pair(
        Tables(spark, data_dir).split_metrics(), CAGR_SPLIT
    )


def winner_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the monthly returns of the top 100 screened rules."""
    return correlation.winner_correlations(
        Tables(spark, data_dir).split_metrics(), CAGR_SPLIT
    )


def diversified_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 50 winners in rank order, skipping rules highly correlated with those already selected."""
    return correlation.diversified_selection(
        Tables(spark, data_dir).split_metrics(), CAGR_SPLIT
    )


def neighbor_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule with its period and threshold neighbors to distinguish robust parameters from outliers."""
    return neighbors.neighbor_robustness(Tables(spark, data_dir).split_metrics())


def parameter_hill_climb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rule's local optimum over neighboring periods and thresholds, and the size of its basin of attraction."""
    return neighbors.hill_climb(Tables(spark, data_dir).split_metrics())
