"""Walk-forward jobs over the daily store."""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rulescreen.operators import daily, walk_studies
from rulescreen.operators import walk as walking
from rulescreen.session import materialize, meanwhile
from rulescreen.settings import (
    GEOMETRIC_WALK,
    ROLLING_WALKS,
    SINGLE_ANCHOR_WALK,
    STRICT_LINEAR_WALK,
    WalkForwardConfig,
)
from rulescreen.sources.daily_store import DailyStore
from rulescreen.sources.reports import (
    to_single_sorted_partition,
    write_csv_report,
    write_findings,
    write_per_anchor,
)


@dataclass(frozen=True)
class WalkResult:
    """Walk-forward output: each anchor's evaluated winners with their metrics, and one ``summary`` row per anchor."""

    winners: DataFrame
    summary: DataFrame


def walk_forward(
    spark: SparkSession,
    returns: str,
    output: str,
    walk: WalkForwardConfig = GEOMETRIC_WALK,
    keep_empty_anchors: bool = False,
) -> WalkResult:
    """Run a walk-forward analysis, writing each anchor's winners as Parquet and the summary as CSV.

    Anchors with no evaluated winners are omitted from the summary. Set ``keep_empty_anchors`` to include them with null averages.
    """
    result = run_walk(read_rule_months(spark, returns, walk), walk, output)
    if keep_empty_anchors:
        anchors = walking.window_bounds(spark, [walk]).select("anchor", "forward_end")
        padded_winners = result.winners.unionByName(anchors, allowMissingColumns=True)
        result = WalkResult(result.winners, walking.summarize_winners(padded_winners))
    return write_detail(result, walk, output)


def walk_forward_averages(
    spark: SparkSession,
    returns: str,
    output: str,
    walk: WalkForwardConfig = STRICT_LINEAR_WALK,
) -> WalkResult:
    """Run a walk-forward analysis with many winners, writing only per-anchor averages and a combined summary."""
    result = run_walk(read_rule_months(spark, returns, walk), walk, output)
    summary = materialize(result.summary)
    with meanwhile(
        spark, write_per_anchor, summary, walk.anchors, f"{output}/averages"
    ):
        to_single_sorted_partition(summary, "anchor").write.mode("overwrite").parquet(
            f"{output}/summary"
        )
    return WalkResult(result.winners, summary)


def single_anchor(
    spark: SparkSession,
    returns: str,
    output: str,
    anchor: date = SINGLE_ANCHOR_WALK.first_anchor,
    profile: str = SINGLE_ANCHOR_WALK.profile,
    look_back_days: int = SINGLE_ANCHOR_WALK.look_back_days,
    look_forward_days: int = SINGLE_ANCHOR_WALK.look_forward_days,
    top_n: int = SINGLE_ANCHOR_WALK.top_n,
    min_cagr: float | None = None,
) -> WalkResult:
    """Select the top rules still active at one month-start anchor and evaluate them over the forward window.

    ``min_cagr`` defaults to 5 percent, in the units of the profile.
    """
    if min_cagr is None:
        min_cagr = SINGLE_ANCHOR_WALK.min_cagr / (100 if profile == "calendar" else 1)
    walk = WalkForwardConfig(
        "exact",
        profile,
        look_back_days,
        look_forward_days,
        top_n,
        min_cagr,
        anchor,
        anchor,
    )
    return walk_forward_averages(spark, returns, output, walk)


def merge_walk_summaries(
    spark: SparkSession,
    returns: str,
    output: str,
    walks: Sequence[WalkForwardConfig] = ROLLING_WALKS,
) -> DataFrame:
    """Run several walk-forward configs on a single store read and write the merged summaries as Parquet and CSV."""
    merged = materialize(
        walk_studies.merged_summaries(read_rule_months(spark, returns, *walks), walks)
    )
    to_single_sorted_partition(merged, "mode", "period").write.mode(
        "overwrite"
    ).parquet(f"{output}/merged_summary")
    write_csv_report(merged, f"{output}/merged_summary_csv", "mode", "period")
    return merged


def read_rule_months(
    spark: SparkSession, returns: str, *walks: WalkForwardConfig
) -> DataFrame:
    """Read daily returns grouped by rule and month, limited to the date range that ``walks`` require."""
    date_range = min(walk.span[0] for walk in walks), max(
        walk.span[1] for walk in walks
    )
    return daily.rule_months(DailyStore(spark, returns).read(date_range))


def run_walk(
    rule_months: DataFrame, walk: WalkForwardConfig, output: str
) -> WalkResult:
    """Select and evaluate the winners. In strict mode, write skipped anchors to ``output/skipped_anchors``."""
    report_context = nullcontext()
    if walk.strict:
        rule_months = materialize(rule_months)
        skipped_anchors = walking.month_coverage(rule_months, [walk]).where(
            "NOT complete"
        )
        report_path = f"{output}/skipped_anchors"
        report_context = meanwhile(
            rule_months.sparkSession,
            write_findings,
            skipped_anchors,
            report_path,
            "Anchors that lack a month",
        )
    with report_context:
        winners = materialize(walking.walk_forward(rule_months, walk))
    return WalkResult(winners, walking.summarize_winners(winners))


def write_detail(
    result: WalkResult, walk: WalkForwardConfig, output: str
) -> WalkResult:
    """Overwrite the configured anchors in ``output/detail`` with their winners, and ``output/summary`` with their averages."""
    averages = result.summary.select("period", "avg_back_cagr", "avg_forward_cagr")
    with meanwhile(
        averages.sparkSession, write_csv_report, averages, f"{output}/summary", "period"
    ):
        write_per_anchor(
            walking.detail(result.winners), walk.anchors, f"{output}/detail"
        )
    return result
