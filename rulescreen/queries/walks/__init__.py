"""Walk-forward queries over the stored daily returns."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rulescreen import settings
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators import daily, walk, walk_studies
from rulescreen.plans import walk_forward
from rulescreen.queries.tables import AS_OF, Tables
from rulescreen.session import new_scratch_dir
from rulescreen.settings import GEOMETRIC_WALK, WalkForwardConfig

LOOKBACK_DAYS = (30, 90, 180, 360)
_ANCHOR_METRICS = ("cum_return", "cagr", "max_drawdown", "romad")


def walk_forward_geometric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top rules by trailing-quarter RoMaD at each month start and evaluate them over the next month."""
    return walk.detail(
        walk_forward.walk_forward(
            *_build_job_args(spark, data_dir), GEOMETRIC_WALK
        ).winners
    )


def walk_forward_whole_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly walk-forward over whole-month windows, with RoMaD scaled by the number of trading days."""
    return walk.detail(
        walk_forward.walk_forward(
            *_build_job_args(spark, data_dir), settings.WHOLE_MONTHS_WALK
        ).winners
    )


def walk_forward_linear_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the winners' linear metrics over three-year lookback and forward windows, skipping anchors with missing months."""
    result = walk_forward.walk_forward_averages(
        *_build_job_args(spark, data_dir), settings.STRICT_LINEAR_WALK
    )
    return result.summary.drop("period")


def single_anchor_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select rules still active at one anchor by ten-year linear metrics and evaluate them over the next ten years."""
    result = walk_forward.single_anchor(
        *_build_job_args(spark, data_dir), profile="linear"
    )
    return _build_anchor_report(result.winners, _ANCHOR_METRICS)


def single_anchor_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select rules still active at one anchor by return over true drawdown, using calendar-time CAGR."""
    result = walk_forward.single_anchor(
        *_build_job_args(spark, data_dir), profile="calendar"
    )
    return _build_anchor_report(result.winners, ("cum_return", "cagr"))


def merge_walk_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-anchor averages of the three rolling walk-forward configs into one table."""
    return walk_forward.merge_walk_summaries(*_build_job_args(spark, data_dir))


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored rule's geometric metrics for the lookback and forward windows of every anchor."""
    return _compute_window_metrics(spark, data_dir, GEOMETRIC_WALK)


def metrics_geometric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored rule's metrics per whole-month window, with RoMaD scaled by the number of trading days."""
    return _compute_window_metrics(spark, data_dir, settings.WHOLE_MONTHS_WALK)


def metrics_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored rule's linear metrics for the ten years before and after the single anchor."""
    return _compute_window_metrics(spark, data_dir, settings.SINGLE_ANCHOR_WALK)


def metrics_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored rule's calendar-time metrics for the ten years before and after the single anchor."""
    return _compute_window_metrics(
        spark, data_dir, replace(settings.SINGLE_ANCHOR_WALK, profile="calendar")
    )


def top_by_romad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anchor's point-in-time winners, including those that could not be evaluated in the forward window."""
    winners = walk.walk_winners(_read_rule_months(spark, data_dir), GEOMETRIC_WALK)
    return walk.detail(winners).drop("cagr_forward", "romad_forward")


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly walk-forward's mean lookback and forward CAGR per anchor."""
    return walk.summarize_winners(
        walk.walk_forward(_read_rule_months(spark, data_dir), GEOMETRIC_WALK)
    )


def walk_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report window bounds, month completeness and active rules for each window mode and anchor."""
    anchor_range = {
        "first_anchor": GEOMETRIC_WALK.first_anchor,
        "last_anchor": GEOMETRIC_WALK.last_anchor,
    }
    configs = [
        replace(preset, **anchor_range)
        for preset in (settings.SINGLE_ANCHOR_WALK, *settings.ROLLING_WALKS)
    ]
    return walk.month_coverage(
        daily.distinct_branch_months(Tables(spark, data_dir).read("daily_returns")),
        configs,
    )


def walk_forward_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly walk-forward's averages for several lookback lengths and top-N limits."""
    rule_months = _read_rule_months(
        spark, data_dir, replace(GEOMETRIC_WALK, look_back_days=max(LOOKBACK_DAYS))
    )
    return walk_studies.window_sweep(rule_months, GEOMETRIC_WALK, LOOKBACK_DAYS)


def walk_forward_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily equity and drawdown of an out-of-sample portfolio of the monthly winners."""
    return walk_studies.portfolio_equity(
        _read_rule_months(spark, data_dir), GEOMETRIC_WALK
    )


def winner_target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily target weights and orders per traded ticker for a portfolio of each month's winners."""
    return walk_studies.target_weights(
        Tables(spark, data_dir).read("daily_returns"), GEOMETRIC_WALK
    )


def winner_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turnover of the winner set between consecutive anchors."""
    return walk_studies.winner_turnover(
        _read_rule_months(spark, data_dir), GEOMETRIC_WALK
    )


def rank_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the lookback ranking of all rules predicts the next month's ranking at each anchor."""
    return walk_studies.rank_persistence(
        _read_rule_months(spark, data_dir), GEOMETRIC_WALK
    )


def _build_job_args(
    spark: SparkSession, data_dir: str
) -> tuple[SparkSession, str, str]:
    return (
        spark,
        Tables(spark, data_dir).path("daily_returns"),
        new_scratch_dir(spark, "walk"),
    )


def _read_rule_months(
    spark: SparkSession, data_dir: str, config: WalkForwardConfig = GEOMETRIC_WALK
) -> DataFrame:
    return walk_forward.read_rule_months(
        spark, Tables(spark, data_dir).path("daily_returns"), config
    )


def _compute_window_metrics(
    spark: SparkSession, data_dir: str, config: WalkForwardConfig
) -> DataFrame:
    return walk_studies.window_metrics(
        _read_rule_months(spark, data_dir, config), config
    )


def _build_anchor_report(
    winners: DataFrame, forward_metrics: tuple[str, ...]
) -> DataFrame:
    lookback_cols = aliased_exprs(
        **{metric: f"back_{metric}" for metric in _ANCHOR_METRICS}
    )
    return winners.select(
        "branch",
        "rank",
        *lookback_cols,
        *[f"forward_{metric}" for metric in forward_metrics],
    )
