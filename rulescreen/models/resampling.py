"""Bootstrap statistics of monthly lookback returns (Efron, 1979; White, *A Reality Check for Data Snooping*, 2000).

All branches in ``split_metrics`` cover the same months, so each resample is a weight vector over those months and
a single matrix product gives all resampled means. Every task derives the same weights from the seed, so results
are independent of partitioning and task retries.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.matrices import (
    matrix_to_nullable_list_array,
    list_array_to_matrix,
)
from rulescreen.functions.numeric import array_mean
from rulescreen.functions.sql import aliased_exprs
from rulescreen.session import materialize

RESAMPLES = 4000
_BLOCK_ROWS = 256
_STATISTIC_DECIMALS = 9


def bootstrap_intervals(
    metrics: DataFrame,
    confidence_level: float = 0.9,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each branch's mean monthly gross return with a percentile bootstrap confidence interval."""
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    @F.arrow_udf("array<double>")
    def compute_interval(returns: pa.Array) -> pa.Array:
        # Deviations from the median are exactly 0 in months with no trades, so a resample of only those has an exact mean.
        matrix = list_array_to_matrix(returns)
        medians = np.median(matrix, axis=1, keepdims=True)
        blocks = _resampled_means(matrix - medians, resamples, seed)
        deviations = [
            np.quantile(block, quantiles, axis=1, method="nearest").T
            for block in blocks
        ]
        return matrix_to_nullable_list_array(medians + np.vstack(deviations))

    summary_exprs = aliased_exprs(
        mean_gross=array_mean("back_returns"),
        lower_gross="bounds[0]",
        upper_gross="bounds[1]",
    )
    return metrics.withColumn("bounds", compute_interval("back_returns")).select(
        "branch", *summary_exprs
    )


def data_snooping_test(
    metrics: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute each branch's p-value, adjusted for data snooping with White's Reality Check.

    The p-value is the fraction of resamples in which the maximum centered mean across all branches is at least
    this branch's mean net return.
    """
    branches = materialize(
        metrics.select(
            "branch",
            "back_returns",
            *aliased_exprs(mean_gross=array_mean("back_returns"))
        )
    )
    batch_maxima = branches.select("back_returns").mapInArrow(
        partial(_max_centered_means, resamples=resamples, seed=seed),
        "resample bigint, luck double",
    )
    resample_maxima = batch_maxima.groupBy("resample").agg(
        *aliased_exprs(luck="max(luck)")
    )
    null_distribution = np.sort([row.luck for row in resample_maxima.collect()]).round(
        _STATISTIC_DECIMALS
    )

    @F.arrow_udf("double")
    def compute_p_value(mean_gross: pa.Array) -> pa.Array:
        observed = (mean_gross.to_numpy() - 1).round(_STATISTIC_DECIMALS)
        return pa.array(1 - np.searchsorted(null_distribution, observed) / resamples)

    return branches.select(
        "branch", "mean_gross", compute_p_value("mean_gross").alias("adjusted_p")
    )


def _resampled_means(
    values: np.ndarray, resamples: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield each row's mean for each resample of the columns, in blocks of rows that fit in the CPU cache."""
    num_months = values.shape[1]
    weights = (
        np.random.default_rng(seed)
        .multinomial(num_months, np.full(num_months, 1 / num_months), resamples)
        .T
        / num_months
    )
    for start in range(0, len(values), _BLOCK_ROWS):
        yield values[start : start + _BLOCK_ROWS] @ weights


def _max_centered_means(
    batches: Iterator[pa.RecordBatch], resamples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """For each batch and resample, yield the maximum across branches of the resampled mean minus the sample mean."""
    for batch in batches:
        matrix = list_array_to_matrix(batch["back_returns"])
        blocks = _resampled_means(
            matrix - matrix.mean(axis=1, keepdims=True), resamples, seed
        )
        max_means = np.max([block.max(axis=0) for block in blocks], axis=0)
        yield pa.record_batch({"resample": np.arange(resamples), "luck": max_means})
