"""Range partitioning weighted by each row's output row count, which Spark's built-in partitioners cannot account for."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import typed_literal, aliased_exprs
from rulescreen.session import get_parallelism

MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 50_000_000
_SAMPLES_PER_TASK, _MAX_SAMPLES = 1_000, 1_000_000
_SAMPLING_RESOLUTION = 1 << 52


def repartition_by_weighted_range(df: DataFrame, key: str, weight: str) -> DataFrame:
    """Range-partition by the string column ``key`` so that each partition has about the same total ``weight``.

    The partition count is ``get_parallelism``, unless that would put the weight per partition below ``MIN_TASK_ROWS``
    or above ``MAX_TASK_ROWS``. The input is scanned three times, so it should be materialized.
    """
    (total_weight,) = df.selectExpr(f"coalesce(sum({weight}), 0)").first()
    num_partitions = max(
        1,
        math.ceil(total_weight / MAX_TASK_ROWS),
        min(get_parallelism(df.sparkSession), total_weight // MIN_TASK_ROWS),
    )
    if num_partitions == 1:
        return df.repartition(1)
    bounds = typed_literal(
        _sample_range_bounds(df, key, weight, total_weight, num_partitions),
        "array<string>",
    )
    step_sizes = typed_literal(
        [1 << bit for bit in reversed(range(num_partitions.bit_length()))], "array<int>"
    )
    binary_search_expr = f"aggregate({step_sizes}, 0, (task, step) -> task + if(get({bounds}, task + step - 1) < {key}, step, 0))"
    return (
        df.select("*", *aliased_exprs(task_no=binary_search_expr))
        .repartitionById(num_partitions, F.col("task_no"))
        .drop("task_no")
    )


def _sample_range_bounds(
    df: DataFrame, key: str, weight: str, total_weight: int, num_partitions: int
) -> list[str]:
    """Estimate the inclusive upper bound of every partition except the last, sampling rows in proportion to weight."""
    weight_per_sample = total_weight / min(
        num_partitions * _SAMPLES_PER_TASK, _MAX_SAMPLES
    )
    sampled_df = df.where(
        f"pmod(xxhash64({key}), {_SAMPLING_RESOLUTION}) / {_SAMPLING_RESOLUTION} * {weight_per_sample}D < {weight}"
    )
    sample = sampled_df.select(key, weight).toArrow().sort_by(key)
    cum_weights = np.maximum(sample[weight].to_numpy(), weight_per_sample).cumsum()
    return (
        sample[key]
        .take(
            np.searchsorted(
                cum_weights,
                cum_weights[-1] * np.arange(1, num_partitions) / num_partitions,
            )
        )
        .to_pylist()
    )
