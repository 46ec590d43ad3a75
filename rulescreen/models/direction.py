"""Predict next-bar price direction from RSI with one model for all tickers, as an alternative to fixed thresholds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.models.logistic import fit_and_score
from rulescreen.models.saving import write_quality_metrics
from rulescreen.operators.bars import collect_histories
from rulescreen.operators.rsi import with_periods, with_rsi
from rulescreen.session import materialize


def predict_next_day_direction(
    closes: DataFrame,
    output: str,
    scoring_start: date = date(2019, 1, 1),
    periods: Sequence[int] = (2, 5, 14),
    penalty: float = 0.0005,
) -> DataFrame:
    """Train on prices before ``scoring_start`` and score every bar from that date on that is past the RSI warm-up."""
    rsi_df = with_rsi(with_periods(collect_histories(closes), periods))
    bar_pairs_expr = (
        "inline(arrays_zip(bars, slice(bars, 2, size(bars)), rsi)) AS (bar, next, rsi)"
    )
    bar_pairs = rsi_df.selectExpr("ticker", bar_pairs_expr)
    examples = materialize(
        bar_pairs.where("size(array_compact(rsi)) = size(rsi)").select(
            "ticker",
            "bar.trade_date",
            "rsi",
            *aliased_exprs(
                next_date="next.trade_date",
                went_up="int(next.close_price > bar.close_price)",
            ),
        )
    )
    features = [f"(rsi[{index}] - 50) / 50" for index in range(len(periods))]
    train_df = examples.where(F.col("next_date") < scoring_start)
    test_df = examples.where(F.col("trade_date") >= scoring_start)
    scored_df = fit_and_score(train_df, test_df, features, "went_up", penalty, output)
    loss_exprs = {
        name: f"avg(-ln(if(went_up = 1, {probability_column}, 1 - {probability_column})))"
        for name, probability_column in (
            ("log_loss", "probability"),
            ("training_rate_log_loss", "training_mean"),
        )
    }
    write_quality_metrics(
        scored_df.where("went_up IS NOT NULL").agg(*aliased_exprs(**loss_exprs)), output
    )
    return scored_df.select(
        "ticker", "trade_date", "went_up", *aliased_exprs(up_probability="probability")
    )
