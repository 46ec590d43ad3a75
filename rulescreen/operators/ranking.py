"""Distributed top-N and full rankings that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulescreen.functions.numeric import round_for_comparison
from rulescreen.functions.sql import aliased_exprs
from rulescreen.session import materialize, get_parallelism

_TIE_BLOCK_ROWS = 1 << 16


def ranking_order(score_expr: str) -> list[Column]:
    """Return the sort order for all rankings: score descending with nulls last, then branch ascending."""
    return [
        F.desc_nulls_last(F.expr(round_for_comparison(score_expr))),
        F.asc("branch"),
    ]


def first_rows(
    rows: DataFrame, order: Sequence[str | Column], count: int, number_as: str
) -> DataFrame:
    """Return the first ``count`` rows in ``order``, numbered from 1. Each task applies the limit locally first."""
    row_number_col = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(count).withColumn(number_as, row_number_col)


def top_branches(
    rows: DataFrame, score_expr: str, top_n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` branches by ``score_expr`` with their ``rank``, overall or grouped by ``group_cols``."""
    order = ranking_order(score_expr)
    if not group_cols:
        return first_rows(rows, order, top_n, "rank")

    def filter_top_n(
        candidates_df: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        rank_col = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn("rank", rank_col).where(f"rank <= {top_n}")

    # Up to this threshold, Spark limits each group before the shuffle. Above it, pre-filter with a salted top-N.
    spark = rows.sparkSession
    if top_n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = filter_top_n(
            rows, *group_cols, F.expr(f"pmod(hash(branch), {get_parallelism(spark)})")
        )
    return filter_top_n(rows, *group_cols)


def sort_into_partitions(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Sort rows into balanced range partitions, adding the partition ID ``slice_no`` and an increasing ``row_id``."""
    # Materialize first: range partitioning reads its input twice, once to sample it and once to shuffle it.
    sorted_df = (
        materialize(rows)
        .repartitionByRange(get_parallelism(rows.sparkSession), *order)
        .sortWithinPartitions(*order)
    )
    id_cols = aliased_exprs(
        slice_no="spark_partition_id()", row_id="monotonically_increasing_id()"
    )
    return materialize(sorted_df.select("*", *id_cols))


def with_position(
    rows: DataFrame, order: Sequence[str | Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's one-based ``position`` in ``order`` within its group, and the group's row count as ``total``.

    Rows are sorted globally and numbered within each range partition. The window runs only over the
    per-partition row counts, to compute each partition's offset.
    """
    sorted_df = sort_into_partitions(rows, *group_cols, *order)
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets_df = (
        sorted_df.groupBy(*group_cols, "slice_no")
        .agg(*aliased_exprs(first_id="min(row_id)", slice_rows="count(*)"))
        .select(
            *group_cols,
            "slice_no",
            *aliased_exprs(
                shift=f"sum(slice_rows) OVER ({partition_clause} ORDER BY slice_no) - slice_rows - first_id + 1",
                total=f"sum(slice_rows) OVER ({partition_clause})",
            ),
        )
    )
    return sorted_df.join(offsets_df, [*group_cols, "slice_no"]).select(
        *rows.columns, *aliased_exprs(position="row_id + shift"), "total"
    )


def with_tie_bounds(
    rows: DataFrame, score_expr: str, group_cols: Sequence[str]
) -> DataFrame:
    """Rank all branches in each group by a non-null score, highest first.

    Adds ``first_tied`` and ``last_tied``, the first and last positions with the row's score, and ``total``.
    Idle rules all share one score, so the join key includes a position block to avoid skew on large ties.
    """
    scored_df = rows.select("*", *aliased_exprs(tie=round_for_comparison(score_expr)))
    ranked_df = with_position(scored_df, [F.desc("tie"), "branch"], group_cols)
    ties_df = (
        ranked_df.groupBy(*group_cols, "tie")
        .agg(*aliased_exprs(first_tied="min(position)", last_tied="max(position)"))
        .where("last_tied > first_tied")
        .select(
            "*",
            *aliased_exprs(
                block=f"explode(sequence(first_tied div {_TIE_BLOCK_ROWS}, last_tied div {_TIE_BLOCK_ROWS}))"
            ),
        )
    )
    tie_bound_cols = aliased_exprs(
        first_tied="coalesce(first_tied, position)",
        last_tied="coalesce(last_tied, position)",
    )
    return (
        ranked_df.select("*", *aliased_exprs(block=f"position div {_TIE_BLOCK_ROWS}"))
        .join(ties_df, [*group_cols, "tie", "block"], "left")
        .select(*rows.columns, *tie_bound_cols, "total")
    )
