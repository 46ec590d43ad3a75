"""Walk-forward selection over monthly rule returns, computed for all anchors in one query plan."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.functions.dates import month_label, truncate_to_month
from rulescreen.functions.metrics import IN_MARKET_PROFILE, PROFILES, MetricProfile
from rulescreen.functions.numeric import meets_minimum
from rulescreen.functions.sql import typed_literal, create_literal_df, aliased_exprs
from rulescreen.operators.daily import fill_null_factors
from rulescreen.operators.ranking import top_branches
from rulescreen.operators.segments import aggregate_windows
from rulescreen.settings import SIDES, WalkForwardConfig


def score_windows(
    rule_months: DataFrame, *walks: WalkForwardConfig, in_market: bool = False
) -> DataFrame:
    """Compute back and forward window metrics for each branch at every anchor where it has data.

    Walks with the same mode and profile can be scored in one pass and are identified by ``walk_no``. Metrics
    and the ``rows`` count are prefixed with ``back_`` and ``forward_``; metrics of an empty window are not
    meaningful. ``in_market`` adds the percentage of days in the market.
    """
    if len({(walk.mode, walk.profile) for walk in walks}) != 1:
        raise ValueError(
            "Walks that are scored together need the same mode and profile."
        )
    in_market_formulas = IN_MARKET_PROFILE.formulas if in_market else {}
    profile = MetricProfile(
        {
            "rows": "bigint({t}.periods)",
            **PROFILES[walks[0].profile].formulas,
            **in_market_formulas,
        }
    )
    metric_cols = aliased_exprs(
        **profile.metrics("back", "datediff(anchor, back_start)", "back_"),
        **profile.metrics("forward", "datediff(forward_end, anchor) + 1", "forward_"),
    )
    aggregates = aggregate_windows(
        fill_null_factors(rule_months) if walks[0].strict else rule_months,
        walks,
        profile.fields,
    )
    return aggregates.select(
        "walk_no", "anchor", "forward_end", "branch", "recently_active", *metric_cols
    )


def pick_winners(scores: DataFrame, walk: WalkForwardConfig) -> DataFrame:
    """Select the top branches per anchor by back RoMaD, among those that meet the minimum back CAGR."""
    candidates = scores.where(
        f"back_rows > 0 AND {meets_minimum('back_cagr', walk.min_cagr)}"
    )
    if walk.active_only:
        candidates = candidates.where("recently_active")
    return top_branches(candidates, "back_romad", walk.top_n, ["walk_no", "anchor"])


def walk_winners(rule_months: DataFrame, walk: WalkForwardConfig) -> DataFrame:
    """Return each anchor's winners and their scores, including winners with no forward rows."""
    if not walk.strict:
        return pick_winners(score_windows(rule_months, walk), walk)
    complete_anchors = [
        row.anchor
        for row in month_coverage(rule_months, [walk]).where("complete").collect()
    ]
    if complete_anchors:
        walk = replace(
            walk, first_anchor=min(complete_anchors), last_anchor=max(complete_anchors)
        )
    is_complete = (
        f"array_contains({typed_literal(complete_anchors, 'array<date>')}, anchor)"
    )
    return pick_winners(score_windows(rule_months, walk).where(is_complete), walk)


def walk_forward(rule_months: DataFrame, walk: WalkForwardConfig) -> DataFrame:
    """Return the winners that have forward rows. Excluded winners leave gaps in ``rank``."""
    return walk_winners(rule_months, walk).where("forward_rows > 0")


def detail(winners: DataFrame) -> DataFrame:
    """Select the ``walk_forward`` columns that are stored for each anchor."""
    metric_aliases = {
        f"{metric}_{side}": f"{side}_{metric}"
        for side in SIDES
        for metric in ("cagr", "romad")
    }
    return winners.select("anchor", "branch", "rank", *aliased_exprs(**metric_aliases))


def summarize_winners(winners: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the winner count and unweighted mean back and forward CAGR for each anchor."""
    return winners.groupBy(
        *group_cols,
        *aliased_exprs(period=month_label("anchor")),
        "anchor",
        "forward_end",
    ).agg(
        *aliased_exprs(
            branches="count(branch)",
            avg_back_cagr="avg(back_cagr)",
            avg_forward_cagr="avg(forward_cagr)",
        )
    )


def window_bounds(spark: SparkSession, walks: Sequence[WalkForwardConfig]) -> DataFrame:
    """Return one row per walk and anchor, with its ``mode``, ``back_start`` and ``forward_end``."""
    rows = [
        {"mode": walk.mode, **vars(windows)}
        for walk in walks
        for windows in walk.windows
    ]
    return create_literal_df(
        spark, rows, "mode string, anchor date, back_start date, forward_end date"
    )


def month_coverage(
    branch_months: DataFrame, walks: Sequence[WalkForwardConfig]
) -> DataFrame:
    """Return ``window_bounds`` with required and stored month counts. Expects distinct branch-months.

    ``active_branches`` counts the branches with data in the month before the anchor.
    """
    branch_counts = branch_months.groupBy("month_start").agg(
        *aliased_exprs(branches="count(*)", stored="true")
    )
    bounds = window_bounds(branch_months.sparkSession, walks)
    first_month = truncate_to_month("back_start")
    offsets = f"sequence(0, int(months_between({truncate_to_month('forward_end')}, {first_month})))"
    required_months = aliased_exprs(
        month_start=f"explode(transform({offsets}, n -> add_months({first_month}, n)))"
    )
    return (
        bounds.select("*", *required_months)
        .join(F.broadcast(branch_counts), "month_start", "left")
        .groupBy(*bounds.columns)
        .agg(
            *aliased_exprs(
                months_needed="int(count(*))",
                months_stored="int(count(stored))",
                complete="count(stored) = count(*)",
                active_branches="coalesce(max(branches) FILTER (WHERE month_start = add_months(anchor, -1)), 0)",
            )
        )
    )
