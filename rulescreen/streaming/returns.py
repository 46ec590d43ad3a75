"""Streaming jobs that ingest daily returns from evaluator runs.

Neither job keeps state in Spark. Each micro-batch is appended to a log partitioned by month, and duplicates and
restatements are resolved against the logged rows of the affected months only.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from rulescreen import schemas
from rulescreen.functions.dates import truncate_to_month, month_starts
from rulescreen.functions.sql import aliased_exprs, collect_sorted_structs
from rulescreen.operators import daily
from rulescreen.operators.walk import pick_winners, score_windows, window_bounds
from rulescreen.session import rebalance
from rulescreen.settings import GEOMETRIC_WALK, AnchorWindows, WalkForwardConfig
from rulescreen.sources.folders import list_child_names
from rulescreen.sources.monthly_store import monthly_store
from rulescreen.sources.versioned import VersionedTable
from rulescreen.streaming.feed import FeedConfig

_METRICS_SCHEMA = f"branch string, month_year string, trading_days bigint, {schemas.METRIC_VALUES_SCHEMA}"
_LEADERS_SCHEMA = "anchor date, leaders array<struct<rank int, branch string, cagr_back double, romad_back double>>"


def stream_monthly_metrics(
    spark: SparkSession, feed: FeedConfig, output: str
) -> DataFrame:
    """Upsert monthly metrics as daily returns arrive, and return the contents of the store."""
    returns_log = _DailyReturnsLog(spark, f"{output}/days")
    store = monthly_store(spark, f"{output}/monthly_metrics", _METRICS_SCHEMA)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        batch_df, months = returns_log.add(df)
        if months:
            # Aggregate before the join so that it shuffles one row per month instead of one per day.
            monthly_df = daily.rule_months(returns_log.of(months))
            affected_df = monthly_df.join(
                daily.distinct_branch_months(batch_df),
                ["branch", "month_start"],
                "left_semi",
            )
            store.upsert(daily.monthly_metrics(affected_df), batch_id)

    feed.run(feed.read(spark, schemas.DAILY_RETURNS_SCHEMA), process_batch, output)
    return store.read()


def stream_anchor_leaders(
    spark: SparkSession,
    feed: FeedConfig,
    output: str,
    walk: WalkForwardConfig = GEOMETRIC_WALK,
) -> DataFrame:
    """Upsert the winners of each lookback window as daily returns arrive; return one row per anchor and winner.

    A restated factor can make any branch a winner, so all branches of an affected anchor are re-ranked.
    """
    if walk.strict:
        raise ValueError(
            "Leaders depend on back windows only, which is not true of a strict walk."
        )
    returns_log = _DailyReturnsLog(spark, f"{output}/days")
    leaders_table = VersionedTable(
        spark, f"{output}/leaders", ("anchor",), _LEADERS_SCHEMA
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        _, months = returns_log.add(df)
        if anchor_ranges := _get_affected_anchor_ranges(walk, months):
            required_months = {
                month
                for anchor_range in anchor_ranges
                for windows in anchor_range.windows
                for month in _get_lookback_months(windows)
            }
            leaders_table.upsert(
                _build_leaderboards(
                    daily.rule_months(returns_log.of(required_months)), anchor_ranges
                ),
                batch_id,
            )

    feed.run(feed.read(spark, schemas.DAILY_RETURNS_SCHEMA), process_batch, output)
    leaders_df = leaders_table.read().selectExpr("anchor", "inline(leaders)")
    return leaders_df.select("anchor", "branch", "rank", "cagr_back", "romad_back")


@dataclass(frozen=True)
class _DailyReturnsLog:
    """Append-only log of ingested rows, partitioned by month. Rows from a replayed batch are deduplicated downstream."""

    spark: SparkSession
    folder: str

    def add(self, df: DataFrame) -> tuple[DataFrame, set[date]]:
        """Append a batch and return it with its distinct months. Re-reading its source files is cheaper than caching it."""
        batch_df = df.select(
            "*", *aliased_exprs(month_start=truncate_to_month("trade_date"))
        )
        rebalance(batch_df, "month_start").write.mode("append").partitionBy(
            "month_start"
        ).parquet(self.folder)
        return batch_df, {
            row.month_start
            for row in batch_df.select("month_start").distinct().collect()
        }

    def of(self, months: Iterable[date]) -> DataFrame:
        """Read the given month partitions, at least one of which must exist. Other partitions are not listed or opened."""
        partitions = {f"month_start={month}" for month in months}.intersection(
            list_child_names(self.spark, self.folder)
        )
        return self.spark.read.schema(schemas.DAILY_RETURNS_SCHEMA).parquet(
            *(f"{self.folder}/{partition}" for partition in partitions)
        )


def _get_lookback_months(windows: AnchorWindows) -> list[date]:
    return month_starts(windows.back_start, windows.anchor - timedelta(1))


def _get_affected_anchor_ranges(
    walk: WalkForwardConfig, months: set[date]
) -> list[WalkForwardConfig]:
    """Return one config per contiguous range of anchors whose lookback windows include any of the given months."""
    groups = groupby(
        walk.windows,
        lambda windows: not months.isdisjoint(_get_lookback_months(windows)),
    )
    affected_groups = [list(windows) for is_affected, windows in groups if is_affected]
    return [
        replace(walk, first_anchor=group[0].anchor, last_anchor=group[-1].anchor)
        for group in affected_groups
    ]


def _build_leaderboards(
    monthly_df: DataFrame, anchor_ranges: list[WalkForwardConfig]
) -> DataFrame:
    """Build one row per anchor in the ranges, so that the upsert also overwrites anchors with no remaining leaders."""
    winners_df = pick_winners(
        score_windows(monthly_df, *anchor_ranges), anchor_ranges[0]
    ).select(
        "anchor",
        "rank",
        "branch",
        *aliased_exprs(cagr_back="back_cagr", romad_back="back_romad"),
    )
    anchors_df = window_bounds(monthly_df.sparkSession, anchor_ranges).select("anchor")
    leaders_expr = collect_sorted_structs(
        "rank", "branch", "cagr_back", "romad_back", where="rank IS NOT NULL"
    )
    return (
        winners_df.unionByName(anchors_df, allowMissingColumns=True)
        .groupBy("anchor")
        .agg(*aliased_exprs(leaders=leaders_expr))
    )
