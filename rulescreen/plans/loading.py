"""Jobs that load evaluator runs into a daily store with concurrent writers."""

from contextlib import ExitStack
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.operators import daily
from rulescreen.operators.ranking import with_position
from rulescreen.session import meanwhile
from rulescreen.sources.daily_store import DailyStore


def load_runs(
    spark: SparkSession, returns: str, store: str, waves: int = 2, writers: int = 2
) -> None:
    """Load the runs in ``returns`` into a daily store, oldest first, then expire the superseded files.

    Runs are split evenly into ``waves`` batches, with earlier batches larger if needed. Each batch is written by
    ``writers`` concurrent writers, one per range of branches. A batch overwrites every branch-month it has rows for,
    so the load is idempotent, even after an interruption. Any write still unfinished at the end is treated as
    abandoned.
    """
    if min(waves, writers) < 1:
        raise ValueError("waves and writers must be at least 1.")
    daily_returns = DailyStore(spark, returns).read()
    with meanwhile(
        spark, _compute_range_bounds, daily_returns, "branch", writers
    ) as branch_bounds_future:
        run_bounds = _compute_range_bounds(daily_returns, "run_id", waves)
    for batch in _split_by_range(daily_returns, "run_id", run_bounds):
        with ExitStack() as stack:
            for writer_rows in _split_by_range(
                batch, "branch", branch_bounds_future.result()
            ):
                stack.enter_context(meanwhile(spark, write_runs, writer_rows, store))
    DailyStore(spark, store).expire(abandoned_after=timedelta(0))


def write_runs(rows: DataFrame, store: str) -> None:
    """Atomically overwrite the branch-months in ``rows`` with the latest valid factor for each day.

    Concurrent writers only need to share the store directory. A writer retries on conflict.
    """
    DailyStore(rows.sparkSession, store).merge(daily.compact_for_store(rows))


def _compute_range_bounds(rows: DataFrame, column: str, shares: int) -> list:
    """Split a column's distinct values into equal-sized ranges, and return the lower bounds of all but the first."""
    ranked = with_position(rows.select(column).distinct(), [column])
    lower_bounds = ranked.groupBy(F.expr(f"(position - 1) * {shares} div total")).agg(
        F.min(column).alias("start")
    )
    return sorted(row.start for row in lower_bounds.collect())[1:]


def _split_by_range(
    rows: DataFrame, column: str, lower_bounds: list
) -> list[DataFrame]:
    predicates = [
        F.lit(True),
        *(F.col(column) >= bound for bound in lower_bounds),
        F.lit(False),
    ]
    return [
        rows.where(at_least_lower & ~at_least_upper)
        for at_least_lower, at_least_upper in pairwise(predicates)
    ]
