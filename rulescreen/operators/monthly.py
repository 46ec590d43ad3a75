"""Deduplicate, gap-fill, pivot and roll up stored monthly metric cells."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulescreen.functions.compounding import tally
from rulescreen.functions.dates import is_month_label, to_month_index
from rulescreen.functions.metrics import ROLLUP_PROFILE
from rulescreen.functions.numeric import finite_or, is_finite, null_if_nan
from rulescreen.functions.sql import (
    typed_literal,
    aliased_exprs,
    collect_sorted_structs,
    struct_of,
    to_dense_array,
)
from rulescreen.operators.keyed import latest_per_key
from rulescreen.operators.ranking import with_position, with_tie_bounds
from rulescreen.schemas import METRIC_FIELDS
from rulescreen.session import repartition_by_keys

# Metric values for a month spent entirely in cash.
IDLE_CELL = {"cagr": "0D", "days_in_market": "0D", "calmar": "0D", "gross_return": "1D"}
BRANCHES_PER_SHARD = 500


def parse_valid_cells(shards_df: DataFrame) -> DataFrame:
    """Unpack cells into metric columns, requiring a valid month, four entries and finite days in market and gross return."""
    metric_exprs = {
        name: null_if_nan(f"get(cell, {index})")
        for index, name in enumerate(METRIC_FIELDS)
    }
    return (
        shards_df.where(
            f"size(cell) = {len(METRIC_FIELDS)} AND {is_month_label('month_year')}"
        )
        .select("branch", "month_year", "shard_no", *aliased_exprs(**metric_exprs))
        .where(f"{is_finite('days_in_market')} AND {is_finite('gross_return')}")
    )


def latest_valid_cells(shards_df: DataFrame) -> DataFrame:
    """Deduplicate valid cells by branch and month, keeping the one from the latest shard."""
    return latest_per_key(
        parse_valid_cells(shards_df), ["branch", "month_year"], "shard_no"
    )


def with_cell(metrics_df: DataFrame) -> DataFrame:
    """Add a ``cell`` array column containing the four monthly metrics."""
    return metrics_df.select(
        "*", *aliased_exprs(cell=f"array({', '.join(METRIC_FIELDS)})")
    )


def stored_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``month_year`` values. Months have low cardinality, so collecting them is safe."""
    return sorted(
        row.month_year for row in df.select("month_year").distinct().collect()
    )


def fill_missing_cells(shards_df: DataFrame) -> DataFrame:
    """Return a row for every branch and month, filling missing cells and non-finite metrics from ``IDLE_CELL``."""
    valid_months_df = shards_df.where(is_month_label("month_year"))
    latest_df = valid_months_df.groupBy("branch", "month_year").agg(
        *aliased_exprs(
            **{
                name: f"max_by(get(cell, {index}), shard_no) FILTER (WHERE cell IS NOT NULL)"
                for index, name in enumerate(METRIC_FIELDS)
            },
            absent="count(cell) = 0",
        )
    )
    finite_exprs = {
        name: finite_or(name, default) for name, default in IDLE_CELL.items()
    }
    stored_cell_expr = struct_of(
        {"month_year": "month_year", **finite_exprs, "absent": "absent"}
    )
    default_cell_expr = struct_of(
        {"month_year": "label", **IDLE_CELL, "absent": "true"}
    )
    missing_months_expr = f"array_except({typed_literal(stored_months(valid_months_df), 'array<string>')}, cells.month_year)"
    return (
        repartition_by_keys(latest_df, "branch")
        .groupBy("branch")
        .agg(*aliased_exprs(cells=f"collect_list({stored_cell_expr})"))
        .select(
            "branch",
            F.expr(
                f"inline(concat(cells, transform({missing_months_expr}, label -> {default_cell_expr})))"
            ),
        )
    )


def yearly_rollup(cells_df: DataFrame) -> DataFrame:
    """Aggregate metrics by branch and year. A row is ``complete`` if it covers every month of that year in the input."""
    months_per_year = typed_literal(
        Counter(month[:4] for month in stored_months(cells_df)), "map<string, int>"
    )
    yearly_df = (
        repartition_by_keys(cells_df, "branch")
        .groupBy("branch", *aliased_exprs(year_label="left(month_year, 4)"))
        .agg(
            *aliased_exprs(
                cells=collect_sorted_structs("month_year", "gross_return"),
                days_in_market="avg(days_in_market)",
            )
        )
        .select(
            "*", *aliased_exprs(run=tally("cells.gross_return", ROLLUP_PROFILE.fields))
        )
    )
    coverage_cols = aliased_exprs(
        calendar_year="int(year_label)",
        months="run.periods",
        complete=f"run.periods = element_at({months_per_year}, year_label)",
    )
    cagr, calmar, gross_percent = aliased_exprs(**ROLLUP_PROFILE.metrics("run"))
    return yearly_df.select(
        "branch", *coverage_cols, cagr, "days_in_market", calmar, gross_percent
    )


def trailing_ranks(cells_df: DataFrame, window_months: int = 12) -> DataFrame:
    """Rank branches in each month by their trailing return over ``window_months``, excluding incomplete windows."""
    trailing_window = (
        Window.partitionBy("branch")
        .orderBy("month_no")
        .rangeBetween(1 - window_months, 0)
    )
    trailing_df = (
        repartition_by_keys(cells_df, "branch")
        .select("*", *aliased_exprs(month_no=to_month_index("month_year")))
        .select(
            "branch",
            "month_year",
            F.product("gross_return").over(trailing_window).alias("gross_return"),
            F.avg("days_in_market").over(trailing_window).alias("days_in_market"),
            F.count("*").over(trailing_window).alias("cells"),
        )
        .where(f"cells = {window_months}")
        .drop("cells")
    )
    ranked_df = with_tie_bounds(trailing_df, "gross_return", ["month_year"])
    return ranked_df.select(
        *trailing_df.columns, *aliased_exprs(rank="first_tied", ranked="total")
    )


def with_shard_position(
    branches_df: DataFrame, sort_col: str, shard_size: int
) -> DataFrame:
    """Assign sorted branches (one row each) to shards, adding a zero-based ``shard`` and ``column_no`` within it."""
    shard_cols = aliased_exprs(
        shard=f"int((position - 1) div {shard_size})",
        column_no=f"int(pmod(position - 1, {shard_size}))",
    )
    return with_position(branches_df, [sort_col]).select(
        *branches_df.columns, *shard_cols
    )


def pivot_shards(
    cells_df: DataFrame, shard_size: int = BRANCHES_PER_SHARD
) -> tuple[DataFrame, DataFrame]:
    """Split the sorted branches into shards and pivot their gross returns.

    Returns two DataFrames. The first has one row per ``shard`` with its sorted ``branches``. The second has one
    row per shard and month with the parallel array ``gross_returns``, null where a branch has no cell.
    """
    agg_cols = aliased_exprs(cells="collect_list(struct(month_year, gross_return))")
    branches_df = (
        repartition_by_keys(cells_df, "branch").groupBy("branch").agg(*agg_cols)
    )
    sharded_df = with_shard_position(branches_df, "branch", shard_size)
    shard_branches_df = sharded_df.groupBy("shard").agg(
        *aliased_exprs(branches="sort_array(collect_list(branch))")
    )
    shard_bounds_df = shard_branches_df.select(
        "shard",
        *aliased_exprs(
            first_branch="array_min(branches)",
            last_branch="array_max(branches)",
            width="size(branches)",
        ),
    )
    padding_expr = (
        "array_repeat(double(NULL), width - 1 - array_max(entries.column_no))"
    )
    pivoted_df = (
        repartition_by_keys(sharded_df, "shard")
        .select("shard", "column_no", F.inline("cells"))
        .groupBy("shard", "month_year")
        .agg(
            *aliased_exprs(entries=collect_sorted_structs("column_no", "gross_return"))
        )
        .join(shard_bounds_df, "shard")
        .select(
            "shard",
            "month_year",
            "first_branch",
            "last_branch",
            *aliased_exprs(
                gross_returns=f"concat({to_dense_array('entries', 'column_no', 'gross_return', '0')}, {padding_expr})"
            ),
        )
    )
    return shard_branches_df, pivoted_df
