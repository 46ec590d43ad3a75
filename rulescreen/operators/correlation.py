"""Pairwise correlation and diversified selection of a split's winners, based on monthly back-window returns."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.matrices import list_array_to_matrix
from rulescreen.functions.numeric import (
    COMPARISON_DECIMALS,
    array_mean,
    array_sum,
    clamp_correlation,
    dot_product,
)
from rulescreen.functions.sql import evaluate_once, typed_literal, aliased_exprs
from rulescreen.operators.split import winners
from rulescreen.session import materialize, repartition_by_keys
from rulescreen.settings import SplitConfig

_SHORTLIST_ROWS = 256


def winner_correlations(
    metrics: DataFrame, split: SplitConfig, top_n: int = 100
) -> DataFrame:
    """Correlate the back-window returns of the ``top_n`` winners, one row per pair with the better rank first."""
    winners_df = _with_normalized_returns(
        metrics, replace(split, top_n=min(top_n, split.top_n))
    )
    left = winners_df.select(
        *aliased_exprs(
            rank_a="rank",
            branch_a="branch",
            returns_a="back_returns",
            pattern_a="pattern",
        )
    )
    right = winners_df.where("rank > 1").select(
        "*", *aliased_exprs(rank_a="explode(sequence(1, rank - 1))")
    )
    output_cols = aliased_exprs(
        branch_b="branch",
        correlation=clamp_correlation("r"),
        joint_loss_months="size(filter(zip_with(returns_a, back_returns, (a, b) -> greatest(a, b)), g -> g < 1))",
    )
    pairs = right.join(left, "rank_a").select(
        "*", *aliased_exprs(r=dot_product("pattern_a", "pattern"))
    )
    return pairs.select("branch_a", *output_cols)


def diversified_selection(
    metrics: DataFrame,
    split: SplitConfig,
    count: int = 50,
    max_correlation: float = 0.7,
) -> DataFrame:
    """Greedily select winners in rank order, skipping any that are too correlated with an earlier selection.

    Each iteration processes a shortlist of the best remaining candidates on the driver, then filters out the
    other correlated candidates on the executors. An iteration selects at least one winner, and usually all of them.
    """
    candidates = _with_normalized_returns(metrics, split).drop("back_returns")
    selected_ranks, selected_vectors = [], []
    remaining = candidates
    while len(selected_ranks) < count and (
        shortlist := remaining.orderBy("rank").take(_SHORTLIST_ROWS)
    ):
        for row in shortlist:
            if row.pattern is None:
                selected_ranks.append(row["rank"])
            elif not _is_correlated(
                np.array([row.pattern]), selected_vectors, max_correlation
            )[0]:
                selected_ranks.append(row["rank"])
                selected_vectors.append(row.pattern)
        unprocessed = candidates.where(f"rank > {shortlist[-1]['rank']}")
        remaining = _drop_correlated(unprocessed, selected_vectors, max_correlation)
    pick_no = aliased_exprs(
        pick_no=f"int(array_position({typed_literal(selected_ranks[:count], 'array<int>')}, rank))"
    )
    return candidates.select(*pick_no, "branch", "rank", "back_cagr").where(
        "pick_no > 0"
    )


def _with_normalized_returns(metrics: DataFrame, split: SplitConfig) -> DataFrame:
    """Return the winners with ``pattern``: their mean-centered, L2-normalized back-window returns, null if constant.

    The dot product of two such vectors is their Pearson correlation.
    """
    sum_of_squares = array_sum("transform(back_returns, g -> pow(g - mean, 2))")
    normalized_returns = aliased_exprs(
        pattern="if(length > 0, transform(back_returns, g -> (g - mean) / length), NULL)"
    )
    return materialize(
        repartition_by_keys(winners(metrics, split), "rank")
        .select("*", evaluate_once(mean=array_mean("back_returns")))
        .select("*", evaluate_once(length=f"sqrt({sum_of_squares})"))
        .select("branch", "rank", "back_cagr", "back_returns", *normalized_returns)
    )


def _is_correlated(
    vectors: np.ndarray, selected_vectors: list[list[float]], max_correlation: float
) -> np.ndarray:
    if not selected_vectors:
        return np.zeros(len(vectors), dtype=bool)
    return (
        np.inner(vectors, selected_vectors).round(COMPARISON_DECIMALS)
        >= max_correlation
    ).any(axis=1)


def _drop_correlated(
    candidates: DataFrame, selected_vectors: list[list[float]], max_correlation: float
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_correlated_udf(vectors: pa.Array) -> pa.Array:
        correlated_mask = np.zeros(len(vectors), dtype=bool)
        if vectors.null_count < len(vectors):
            valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
            correlated_mask[valid_mask] = _is_correlated(
                list_array_to_matrix(vectors.drop_null()),
                selected_vectors,
                max_correlation,
            )
        return pa.array(correlated_mask)

    return candidates.where(~is_correlated_udf("pattern"))
