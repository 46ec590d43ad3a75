"""Stored daily returns: deduplication across reruns, aggregation by month, and monthly metrics.

A *rule month* is one row per ``branch`` and ``month_start`` with the date-ordered, parallel arrays ``dates``
and ``factors``. All metrics are computed from rule months. Those produced directly by an evaluation are partitioned
by ``series_id`` and have, in place of ``branch``, the array of ``branches`` that share the month's factors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.compounding import tally
from rulescreen.functions.dates import month_label, truncate_to_month, is_in_date_range
from rulescreen.functions.metrics import MONTHLY_PROFILE
from rulescreen.functions.numeric import array_product, null_if_nan
from rulescreen.functions.returns import sanitize_factor
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators.keyed import (
    SLOT_DATES,
    latest_per_day,
    latest_per_key,
    lookup,
)
from rulescreen.settings import AnchorWindows


def compact(daily_returns: DataFrame) -> DataFrame:
    """Deduplicate by branch and day, keeping the latest run's sanitized ``factor`` and 0/1 signal."""
    cleaned = daily_returns.select(
        "branch",
        "trade_date",
        "run_id",
        *aliased_exprs(
            condition_met="int(condition_met <=> 1)",
            factor=sanitize_factor("trade_returns_day"),
        ),
    )
    return latest_per_key(cleaned, ["branch", "trade_date"], "run_id")


def compact_for_store(daily_returns: DataFrame) -> DataFrame:
    """Return the output of ``compact`` with the daily store's column names."""
    return compact(daily_returns).withColumnRenamed("factor", "trade_returns_day")


def rule_months(daily_returns: DataFrame) -> DataFrame:
    """Deduplicate factors as ``compact`` does and group them into rule months, in a single shuffle."""
    # An empty slot means "no row", so null factors are temporarily encoded as NaN.
    factor_expr = f"coalesce({sanitize_factor('trade_returns_day')}, double('nan'))"
    return latest_per_day(daily_returns, "branch", factor_expr, "run_id").select(
        "branch",
        "month_start",
        *aliased_exprs(
            dates=SLOT_DATES,
            factors=f"transform(array_compact(slots), f -> {null_if_nan('f')})",
        ),
    )


def fill_null_factors(months: DataFrame) -> DataFrame:
    """Replace null factors in rule months with 1, treating them as days in cash."""
    return months.withColumn(
        "factors", F.expr("transform(factors, f -> coalesce(f, 1D))")
    )


def partition_key(months: DataFrame) -> str:
    """Return the partition column that co-locates each branch's months."""
    return "series_id" if "series_id" in months.columns else "branch"


def select_per_branch(months: DataFrame, **columns: str) -> DataFrame:
    """Compute ``columns`` once per row of rule months, and return them for each ``branch`` that shares it."""
    if "branches" not in months.columns:
        return months.select("branch", *aliased_exprs(**columns))
    projected = months.select("series_id", "branches", *aliased_exprs(**columns))
    return projected.select(
        "series_id", *aliased_exprs(branch="explode(branches)"), *columns
    )


def monthly_metrics(months: DataFrame) -> DataFrame:
    """Compute ``trading_days``, CAGR, share of days in the market, Calmar ratio and gross return per rule month."""
    return select_per_branch(
        months.select(
            "*", *aliased_exprs(run=tally("factors", MONTHLY_PROFILE.fields))
        ),
        month_year=month_label("month_start"),
        trading_days="bigint(run.periods)",
        **MONTHLY_PROFILE.metrics("run"),
    )


def monthly_gross_returns(months: DataFrame) -> DataFrame:
    """Compute each rule month's gross return as the product of its non-null factors."""
    return select_per_branch(
        months,
        month_year=month_label("month_start"),
        gross_return=array_product("factors"),
    )


def distinct_branch_months(df: DataFrame) -> DataFrame:
    """Return the distinct ``branch`` and ``month_start`` pairs in the daily rows."""
    return df.select(
        "branch", *aliased_exprs(month_start=truncate_to_month("trade_date"))
    ).distinct()


def filter_by_branch_months(
    df: DataFrame, branch_months: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the daily rows that match the given ``distinct_branch_months``, or exclude them if ``keep=False``."""
    with_month = df.select(
        "*", *aliased_exprs(month_start=truncate_to_month("trade_date"))
    )
    join_type = "left_semi" if keep else "left_anti"
    return lookup(
        with_month, branch_months, ["branch", "month_start"], join_type
    ).select(*df.columns)


def with_side(df: DataFrame, windows: AnchorWindows) -> DataFrame:
    """Add ``side`` (back or forward) to daily rows that fall within one anchor's windows."""
    side_expr = f"if({is_in_date_range('trade_date', windows.anchor, windows.forward_end)}, 'forward', 'back')"
    return df.select("*", *aliased_exprs(side=side_expr))
