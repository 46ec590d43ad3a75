"""Audit statistics for the daily store: its runs, size and return factor distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.dates import month_label, truncate_to_month
from rulescreen.functions.numeric import finite_or
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators.daily import filter_by_branch_months
from rulescreen.operators.keyed import lookup
from rulescreen.schemas import METRIC_FIELDS
from rulescreen.session import as_table

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
_SKETCH_SIZE_LOG2 = 14
# Bitmask of a month's distinct days, so only one row is shuffled for all of them. Bit 0 represents a null date.
_DAY_MASK = "bit_or(shiftleft(1L, coalesce(day(trade_date), 0)))"


def month_totals(stored: DataFrame, run_id: int) -> DataFrame:
    """Compute control totals per branch and month, including duplicates. ``replaced`` flags those ``run_id`` wrote."""
    totals = {
        "row_count": "count(*)",
        "signal_rows": "count_if(condition_met = 1)",
        "factor_sum": f"sum({finite_or('trade_returns_day', '0D')})",
        "first_date": "min(trade_date)",
        "last_date": "max(trade_date)",
        "replaced": f"bool_or(run_id = {run_id})",
    }
    months = stored.groupBy(
        "branch", *aliased_exprs(month_start=truncate_to_month("trade_date"))
    ).agg(*aliased_exprs(**totals))
    return months.select(
        "branch", *aliased_exprs(month_year=month_label("month_start")), *totals
    )


def summarize_months(stored: DataFrame) -> DataFrame:
    """Compute the row count, signal count, latest run ID and compounded return per branch and month."""
    aggs = aliased_exprs(
        row_count="count(*)",
        signal_rows="count_if(condition_met = 1)",
        last_run_id="max(run_id)",
    )
    gross_return = F.product(F.expr("coalesce(trade_returns_day, 1D)")).alias(
        "gross_return"
    )
    months = stored.groupBy(
        "branch", *aliased_exprs(month_year=truncate_to_month("trade_date"))
    ).agg(*aggs, gross_return)
    return months.withColumn("month_year", F.expr(month_label("month_year")))


def with_branch_stats(
    branches: DataFrame, stored: DataFrame, shard_rows: DataFrame
) -> DataFrame:
    """Add daily row and monthly cell statistics to each branch, keeping branches that have no data."""
    daily_stats = stored.groupBy("branch").agg(
        *aliased_exprs(daily_rows="count(*)", signal_rows="count_if(condition_met = 1)")
    )
    metric_cols = {
        name: F.col("cell")[index] for index, name in enumerate(METRIC_FIELDS)
    }
    monthly_stats = (
        shard_rows.where("cell IS NOT NULL")
        .groupBy("branch")
        .agg(
            F.count("*").alias("shard_months"),
            F.product(metric_cols["gross_return"]).alias("gross_return"),
            F.avg(metric_cols["days_in_market"]).alias("days_in_market"),
        )
    )
    joined = branches.join(daily_stats, "branch", "left").join(
        monthly_stats, "branch", "left"
    )
    return joined.fillna(0, ["daily_rows", "signal_rows", "shard_months"])


def append_totals(stored: DataFrame, run_id: int) -> DataFrame:
    """Compute control totals per branch, separating the rows appended by ``run_id`` from those of other runs."""
    months = stored.groupBy(
        "branch", *aliased_exprs(month_start=truncate_to_month("trade_date"))
    ).agg(
        *aliased_exprs(
            day_mask=_DAY_MASK,
            old_rows=f"count_if(run_id <> {run_id})",
            new_rows=f"count_if(run_id = {run_id})",
            new_sum=f"sum(if(run_id = {run_id}, {finite_or('trade_returns_day', '0D')}, 0D))",
        )
    )
    return months.groupBy("branch").agg(
        *aliased_exprs(
            old_rows="sum(old_rows)",
            appended_rows="sum(new_rows)",
            stored_dates="sum(bit_count(day_mask))",
            appended_factor_sum="sum(new_sum)",
        )
    )


def audit_runs(stored: DataFrame) -> DataFrame:
    """Count each run's rows, exact duplicates, and days that later runs superseded or contradicted.

    Rows are counted by month. Values are compared only for branch-months in which two runs wrote the same day.
    """
    by_month = stored.groupBy(
        "branch", *aliased_exprs(month_start=truncate_to_month("trade_date")), "run_id"
    )
    months = as_table(by_month.agg(*aliased_exprs(rows="count(*)", day_mask=_DAY_MASK)))
    overlap_count = aliased_exprs(
        shared_days="sum(bit_count(day_mask)) - bit_count(bit_or(day_mask))"
    )
    overlapping_months = as_table(
        months.groupBy("branch", "month_start")
        .agg(*overlap_count)
        .where("shared_days > 0")
    )
    by_day = filter_by_branch_months(stored, overlapping_months).groupBy(
        "branch", "trade_date", "run_id"
    )
    versions = as_table(
        by_day.agg(
            *aliased_exprs(
                signal="first(condition_met)", factor="first(trade_returns_day)"
            )
        )
    )
    latest_aggs = aliased_exprs(
        last_run="max(run_id)",
        last_signal="max_by(signal, run_id)",
        last_factor="max_by(factor, run_id)",
    )
    with_latest = lookup(
        versions,
        versions.groupBy("branch", "trade_date").agg(*latest_aggs),
        ["branch", "trade_date"],
    )
    differs = aliased_exprs(
        differs="NOT (signal <=> last_signal AND factor <=> last_factor)"
    )
    superseded = with_latest.where("run_id < last_run").select("run_id", *differs)
    return (
        months.unionByName(superseded, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *aliased_exprs(
                stored_rows="sum(rows)",
                branches="count(DISTINCT branch)",
                copies="sum(rows - bit_count(day_mask))",
                superseded="count(differs)",
                contradicted="count_if(differs)",
            )
        )
    )


def approx_factor_quantiles(compacted: DataFrame) -> DataFrame:
    """Compute approximate monthly quantiles of the factors that are neither null nor exactly 1."""
    levels = ", ".join(f"{level}D" for level in QUANTILES.values())
    months = (
        compacted.where("factor <> 1")
        .groupBy(*aliased_exprs(month_start=truncate_to_month("trade_date")))
        .agg(
            *aliased_exprs(
                observations="count(*)",
                quantiles=f"percentile_approx(factor, array({levels}), {_QUANTILE_ACCURACY})",
            )
        )
    )
    estimates = {name: f"quantiles[{index}]" for index, name in enumerate(QUANTILES)}
    return months.select(
        *aliased_exprs(month_year=month_label("month_start")),
        "observations",
        *aliased_exprs(**estimates),
    )


def estimate_active_branches(stored: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct branch counts per month, per year and overall (``all``).

    Theta sketches are built once per month and then merged for the longer spans.
    """
    sketches = aliased_exprs(
        rows="count(*)",
        stored=f"theta_sketch_agg(xxhash64(branch), {_SKETCH_SIZE_LOG2})",
        firing=f"theta_sketch_agg(if(condition_met = 1, xxhash64(branch), NULL), {_SKETCH_SIZE_LOG2})",
    )
    by_month = stored.groupBy(
        *aliased_exprs(month_start=truncate_to_month("trade_date"))
    ).agg(*sketches)
    months = by_month.select("*", *aliased_exprs(month_year=month_label("month_start")))
    estimates = {
        f"{kind}_branches": f"theta_sketch_estimate(theta_union_agg({kind}, {_SKETCH_SIZE_LOG2}))"
        for kind in ("stored", "firing")
    }
    spans = months.select(
        "*",
        *aliased_exprs(span="explode(array(month_year, left(month_year, 4), 'all'))"),
    )
    return spans.groupBy("span").agg(*aliased_exprs(row_count="sum(rows)", **estimates))
