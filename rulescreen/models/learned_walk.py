"""Walk-forward analysis that ranks by model prediction instead of RoMaD, retraining and tuning at every anchor.

Each example is a (branch, anchor) pair, with lookback metrics as features and the forward return as the label.
To avoid look-ahead bias, each anchor trains only on anchors whose forward window ended before it. The most recent
of those form the validation set for tuning the ridge penalty, and the model is then refitted on all of them.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.numeric import linear_score
from rulescreen.functions.sql import create_literal_df, aliased_exprs
from rulescreen.models import ridge
from rulescreen.models.saving import save_and_reload
from rulescreen.operators.ranking import top_branches
from rulescreen.operators.walk import pick_winners, score_windows
from rulescreen.session import materialize
from rulescreen.settings import GEOMETRIC_WALK, WalkForwardConfig

PENALTIES = (0.0001, 0.01, 1.0)
VALIDATION_ANCHORS = 12

# Returns and RoMaD are very heavy-tailed, so bound them with tanh before the least-squares fit.
_FEATURES = (
    "tanh(back_cum_return / 100)",
    "coalesce(back_max_drawdown, 0D) / 100",
    "back_percent_days_in_market / 100",
    "tanh(coalesce(back_romad, 0D) / 10)",
)
_LABEL = "tanh(forward_cum_return / 100)"
_MODELS_SCHEMA = "anchor date, training_examples bigint, penalty double, validation_error double, coefficients array<double>"


def learned_walk_forward(
    monthly_df: DataFrame,
    output: str,
    config: WalkForwardConfig = GEOMETRIC_WALK,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """For each anchor with a model, report the tuning results and compare its top branches with the top by RoMaD.

    Reported returns are the mean forward ``cum_return`` of the selected branches, in percent. ``shared_branches``
    counts the branches selected by both rankings.
    """
    if not config.profile.startswith("geometric"):
        raise ValueError("The model's features are those of a geometric profile.")
    scores = materialize(
        score_windows(monthly_df, config, in_market=True).where("back_rows > 0")
    )
    moments_df = (
        scores.where("forward_rows > 0")
        .groupBy("anchor")
        .agg(ridge.moments(_FEATURES, _LABEL))
    )
    model_rows = _fit_models(
        {row.anchor: np.array(row.moments) for row in moments_df.collect()},
        config,
        penalties,
    )
    models = F.broadcast(
        save_and_reload(
            create_literal_df(monthly_df.sparkSession, model_rows, _MODELS_SCHEMA),
            f"{output}/models",
        )
    )

    predictions = scores.join(models, "anchor").select(
        "*", *aliased_exprs(predicted=linear_score("coefficients", _FEATURES))
    )
    comparison_df = _compare_rankings(
        top_branches(predictions, "predicted", config.top_n, ["anchor"]),
        pick_winners(scores, config),
    )
    return models.join(comparison_df, "anchor").drop("coefficients")


def _fit_models(
    moments: Mapping[date, np.ndarray],
    config: WalkForwardConfig,
    penalties: Sequence[float],
) -> list[dict]:
    """Tune and fit a model for every anchor preceded by at least two completed forward windows."""
    models = []
    windows = config.windows
    for anchor in config.anchors:
        past_moments = [
            moments[window.anchor]
            for window in windows
            if window.forward_end < anchor and window.anchor in moments
        ]
        holdout_size = min(VALIDATION_ANCHORS, len(past_moments) // 2)
        if holdout_size:
            train_moments, holdout_moments = sum(past_moments[:-holdout_size]), sum(
                past_moments[-holdout_size:]
            )
            error, penalty = min(
                (
                    ridge.mean_squared_error(
                        ridge.fit(train_moments, p), holdout_moments
                    ),
                    p,
                )
                for p in penalties
            )
            total_moments = train_moments + holdout_moments
            models.append(
                {
                    "anchor": anchor,
                    "training_examples": int(total_moments[0, 0]),
                    "penalty": penalty,
                    "validation_error": error,
                    "coefficients": ridge.fit(total_moments, penalty).tolist(),
                }
            )
    return models


def _compare_rankings(learned_df: DataFrame, romad_df: DataFrame) -> DataFrame:
    """Return each ranking's branch count and mean forward return per anchor, and the overlap between the two.

    Branches without forward data are excluded.
    """
    rankings = {"learned": learned_df, "romad": romad_df}
    learned_selections, romad_selections = (
        df.where("forward_rows > 0").select(
            "anchor", "branch", "forward_cum_return", F.lit(name).alias("ranking")
        )
        for name, df in rankings.items()
    )
    flag_exprs = {name: f"bool_or(ranking = '{name}')" for name in rankings}
    agg_exprs = {"shared_branches": "count_if(learned AND romad)"}
    for name in rankings:
        agg_exprs[f"{name}_branches"] = f"count_if({name})"
        agg_exprs[f"{name}_return"] = f"avg(forward_cum_return) FILTER (WHERE {name})"
    selections = (
        learned_selections.unionByName(romad_selections)
        .groupBy("anchor", "branch", "forward_cum_return")
        .agg(*aliased_exprs(**flag_exprs))
    )
    return selections.groupBy("anchor").agg(*aliased_exprs(**agg_exprs))
