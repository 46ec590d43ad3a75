"""Compare each rule with its neighbors: rules that differ only in period and threshold, by at most 1 in each.

Thresholds can be arbitrarily dense, so a pairwise self-join is avoided. Parameters are bucketed into unit grid
cells, and each rule is replicated to its own cell and the eight adjacent ones. Within a cell, rows are sorted by
the fractional part of their threshold. A rule's neighbors are then the preceding rows not from a lower threshold
cell and the following rows not from a higher one, so two running aggregates cover them. The sorted rows are
range-partitioned evenly and only partition totals are combined in one task, so a hot cell spans many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rulescreen.functions.numeric import round_for_comparison
from rulescreen.functions.sql import aliased_exprs
from rulescreen.operators.branches import well_formed
from rulescreen.operators.graphs import find_roots
from rulescreen.operators.keyed import lookup
from rulescreen.operators.ranking import sort_into_partitions
from rulescreen.session import materialize

_CELL_KEYS = (
    "indicator_ticker",
    "trading_ticker",
    "indicator",
    "direction",
    "days",
    "cell_period",
    "cell_threshold",
)
# Side of a rule in its sorted cell -> (sort direction that puts that side first, neighbor predicate).
_SIDES = {
    "before": ("ASC", "threshold_step <= 0"),
    "after": ("DESC", "threshold_step >= 0"),
}
# Statistic -> (aggregate function, input expression).
_AGGREGATES = {
    "count": ("sum", "1L"),
    "sum": ("sum", "back_cagr"),
    "min": ("min", "back_cagr"),
    "best": ("min", "standing"),
}


def neighbor_robustness(metrics_df: DataFrame) -> DataFrame:
    """Compare each rule's lookback CAGR with its neighbors' to distinguish robust parameters from outliers."""
    return _aggregate_neighborhoods(metrics_df).drop("standing", "best")


def hill_climb(metrics_df: DataFrame) -> DataFrame:
    """Move from each rule to its best neighbor until none is strictly better, and compute each peak's basin size."""
    edge_cols = aliased_exprs(
        node="branch", target="if(best.place < standing.place, best.branch, branch)"
    )
    edges_df = materialize(
        _aggregate_neighborhoods(metrics_df).select(*edge_cols, "back_cagr")
    )
    roots_df = find_roots(edges_df).toDF("branch", "peak", "moves")
    peak_cagr_df = edges_df.where("node = target").select(
        *aliased_exprs(peak="node", peak_cagr="back_cagr")
    )
    peaks_df = (
        roots_df.groupBy("peak")
        .agg(*aliased_exprs(basin_size="count(*)"))
        .join(peak_cagr_df, "peak")
    )
    return lookup(roots_df, peaks_df, ["peak"]).select(
        "branch", "peak", "moves", "peak_cagr", "basin_size"
    )


def _aggregate_neighborhoods(metrics_df: DataFrame) -> DataFrame:
    """Return each well-formed branch's ``standing``, with its neighbors' ``best`` standing and CAGR statistics."""
    agg_specs = {
        f"{stat}_{side}": (
            agg_func,
            sort_direction,
            f"if({predicate}, {value_expr}, NULL)",
        )
        for stat, (agg_func, value_expr) in _AGGREGATES.items()
        for side, (sort_direction, predicate) in _SIDES.items()
    }
    total_exprs = {}
    cross_partition_exprs = {}
    within_partition_exprs = {}
    for name, (agg_func, sort_direction, value_expr) in agg_specs.items():
        total_exprs[name] = f"{agg_func}({value_expr})"
        cross_partition_exprs[f"{name}_outside"] = (
            f"{agg_func}({name}) {_preceding_rows_window(_CELL_KEYS, f'slice_no {sort_direction}')}"
        )
        within_partition_exprs[f"{name}_inside"] = (
            f"{agg_func}({value_expr}) {_preceding_rows_window([*_CELL_KEYS, 'slice_no'], f'row_id {sort_direction}')}"
        )
    sorted_df = sort_into_partitions(
        _explode_neighbor_cells(metrics_df),
        *_CELL_KEYS,
        "fraction",
        "threshold_step",
        "branch",
    )
    cross_partition_df = (
        sorted_df.groupBy(*_CELL_KEYS, "slice_no")
        .agg(*aliased_exprs(**total_exprs))
        .select(*_CELL_KEYS, "slice_no", *aliased_exprs(**cross_partition_exprs))
    )
    running_aggs_df = sorted_df.join(
        cross_partition_df, [*_CELL_KEYS, "slice_no"]
    ).select("*", *aliased_exprs(**within_partition_exprs))

    def get_partial_agg_cols(stat: str) -> list[str]:
        return [
            name
            for name in (*cross_partition_exprs, *within_partition_exprs)
            if name.startswith(stat)
        ]

    count_expr, sum_expr = (
        " + ".join(f"coalesce({name}, 0)" for name in get_partial_agg_cols(stat))
        for stat in ("count", "sum")
    )
    neighbor_cols = aliased_exprs(
        neighbors=count_expr,
        neighbor_mean_cagr=f"try_divide({sum_expr}, {count_expr})",
        neighbor_min_cagr=f"least({', '.join(get_partial_agg_cols('min'))})",
        best=f"least({', '.join(get_partial_agg_cols('best'))})",
    )
    return running_aggs_df.where("period_step = 0 AND threshold_step = 0").select(
        "branch", "back_cagr", "standing", *neighbor_cols
    )


def _explode_neighbor_cells(metrics_df: DataFrame) -> DataFrame:
    """Replicate each rule to its own grid cell and the eight adjacent ones. A lower ``standing`` is better."""
    cell_cols = aliased_exprs(
        cell_period="period + period_step",
        cell_threshold="threshold - pmod(threshold, 1) + threshold_step",
        fraction="round(pmod(threshold, 1), 12)",
        standing=f"struct(-{round_for_comparison('back_cagr')} AS place, branch)",
    )
    return (
        well_formed(metrics_df.select("branch", "back_cagr"))
        .select("*", *aliased_exprs(period_step="explode(array(-1, 0, 1))"))
        .select("*", *aliased_exprs(threshold_step="explode(array(-1, 0, 1))"))
        .select("*", *cell_cols)
        # For very large thresholds, a step of 1 is lost to floating-point rounding and maps to the same cell.
        .where("threshold_step = 0 OR threshold + threshold_step <> threshold")
    )


def _preceding_rows_window(partition_cols: Sequence[str], order_by: str) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
