"""Robustness checks for a split's winners across different years, screens and samples."""

import itertools
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.numeric import array_product, round_for_comparison
from rulescreen.functions.sql import typed_literal, create_literal_df, aliased_exprs
from rulescreen.operators.branches import well_formed
from rulescreen.operators.calendars import PAIR_KEYS
from rulescreen.operators.monthly import stored_months
from rulescreen.operators.ranking import ranking_order, top_branches, with_position
from rulescreen.operators.split import apply_screen, compute_side_metrics, winners
from rulescreen.session import materialize, repartition_by_keys
from rulescreen.settings import SplitConfig

_OUTCOME_AGGREGATES = {
    "forward_complete": "count(forward_cagr)",
    "avg_back_cagr": "avg(back_cagr)",
    "avg_forward_cagr": "avg(forward_cagr)",
}


def rolling_splits(
    cells: DataFrame, split: SplitConfig, back_years: int = 3
) -> DataFrame:
    """Run a walk-forward test per stored year, applying the split's screen and top N to the prior ``back_years``."""
    forward_months = Counter(int(month[:4]) for month in stored_months(cells))
    back_months = {
        year: sum(forward_months[year - offset] for offset in range(1, back_years + 1))
        for year in forward_months
    }
    required_months = {
        side: f"try_element_at({typed_literal(counts, 'map<string, int>')}, string(forward_year))"
        for side, counts in (("back", back_months), ("forward", forward_months))
    }
    exploded = (
        repartition_by_keys(cells, "branch")
        .select("*", *aliased_exprs(years_ahead=f"explode(sequence(0, {back_years}))"))
        .select(
            "*", *aliased_exprs(forward_year="int(left(month_year, 4)) + years_ahead")
        )
    )
    side_filters = {"back": "years_ahead > 0", "forward": "years_ahead = 0"}
    ranked = winners(
        compute_side_metrics(exploded, side_filters, required_months, ["forward_year"]),
        split,
        ["forward_year"],
    )
    complete_count, *means = aliased_exprs(**_OUTCOME_AGGREGATES)
    return ranked.groupBy("forward_year").agg(
        *aliased_exprs(winners="count(*)"),
        complete_count,
        *aliased_exprs(best_branch="min_by(branch, rank)"),
        *means,
    )


def screen_sweep(
    metrics: DataFrame,
    top_counts: Sequence[int] = (10, 100, 25_000),
    min_cagrs: Sequence[float] = (0, 1, 5),
    min_shares: Sequence[float] = (0, 0.03, 0.3),
) -> DataFrame:
    """Summarize winner performance for every combination of top N, minimum CAGR and minimum days in the market."""
    keys = ["top_n", "min_cagr", "min_days_in_market"]
    screen_schema = "min_cagr double, min_days_in_market double"
    screens = [
        dict(zip(keys[1:], values))
        for values in itertools.product(min_cagrs, min_shares)
    ]
    explode_top_n = aliased_exprs(
        top_n=f"explode({typed_literal(list(top_counts), 'array<int>')})"
    )
    screened = metrics.select(
        "*",
        F.expr(f"inline({typed_literal(screens, f'array<struct<{screen_schema}>>')})"),
    ).where(
        f"{round_for_comparison('back_cagr')} >= min_cagr AND {round_for_comparison('back_days_in_market')} >= min_days_in_market"
    )
    ranked = top_branches(screened, "back_cagr", max(top_counts), keys[1:]).select(
        "*", *explode_top_n
    )
    # Placeholder rows with a null branch preserve the combinations that have no winners.
    combinations = create_literal_df(
        metrics.sparkSession, screens, screen_schema
    ).select("*", *explode_top_n)
    return (
        ranked.where("rank <= top_n")
        .unionByName(combinations, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*aliased_exprs(winners="count(branch)", **_OUTCOME_AGGREGATES))
    )


def decile_outcomes(metrics: DataFrame) -> DataFrame:
    """Group all branches into deciles by descending back CAGR and summarize each decile's performance."""
    ranked = with_position(
        metrics.select("branch", "back_cagr", "forward_cagr"),
        ranking_order("back_cagr"),
    )
    return ranked.groupBy(
        *aliased_exprs(decile="int(10 * (position - 1) div total) + 1")
    ).agg(*aliased_exprs(branches="count(*)", **_OUTCOME_AGGREGATES))


def best_per_pair(metrics: DataFrame, split: SplitConfig) -> DataFrame:
    """Return the best screened, well-formed branch per ticker pair, with the pair's number of ``candidates``."""
    output_cols = ("branch", "back_cagr", "back_calmar", "forward_cagr")
    best = f"min(struct(-{round_for_comparison('back_cagr')} AS place, {', '.join(output_cols)}))"
    pairs = (
        well_formed(apply_screen(metrics, split))
        .groupBy(*PAIR_KEYS)
        .agg(*aliased_exprs(candidates="count(*)", best=best))
    )
    return pairs.select(
        *PAIR_KEYS, "candidates", *[f"best.{name}" for name in output_cols]
    )


def overfitting_trials(metrics: DataFrame, num_blocks: int = 8) -> DataFrame:
    """Cross-validate over back window blocks: select the best branch on each possible half and test it on the rest.

    The fraction of ``overfit`` rows, where at least half of all branches beat the selected one out of sample,
    estimates the probability of backtest overfitting (Bailey, Borwein, López de Prado and Zhu, 2015).
    """
    returns_in_block = f"filter(back_returns, (g, i) -> (i * {num_blocks}) div size(back_returns) = block)"
    compounded = aliased_exprs(
        block_returns=f"transform(sequence(0, {num_blocks - 1}), block -> {array_product(returns_in_block)})"
    )
    folds = [
        {
            "picked_on": in_sample,
            "held_out": [
                block for block in range(num_blocks) if block not in in_sample
            ],
        }
        for in_sample in itertools.combinations(range(num_blocks), num_blocks // 2)
    ]
    explode_folds = f"inline({typed_literal(folds, 'array<struct<picked_on array<int>, held_out array<int>>>')})"
    returns = aliased_exprs(
        in_sample_blocks="array_join(picked_on, ',')",
        in_sample_gross=array_product(
            "transform(picked_on, block -> block_returns[block])"
        ),
        out_of_sample_gross=array_product(
            "transform(held_out, block -> block_returns[block])"
        ),
    )
    trials = (
        materialize(metrics.select("branch", *compounded))
        .selectExpr("*", explode_folds)
        .select("branch", *returns)
    )
    best = f"min(struct(-{round_for_comparison('in_sample_gross')} AS place, branch, in_sample_gross, out_of_sample_gross))"
    selected = trials.groupBy("in_sample_blocks").agg(*aliased_exprs(pick=best))
    beats_selected = f"{round_for_comparison('out_of_sample_gross')} > {round_for_comparison('pick.out_of_sample_gross')}"
    outcomes = (
        trials.join(F.broadcast(selected), "in_sample_blocks")
        .groupBy(
            "in_sample_blocks",
            "pick.branch",
            "pick.in_sample_gross",
            "pick.out_of_sample_gross",
        )
        .agg(
            *aliased_exprs(branches="count(*)", beaten_by=f"count_if({beats_selected})")
        )
    )
    return outcomes.select("*", *aliased_exprs(overfit="2 * beaten_by >= branches"))
