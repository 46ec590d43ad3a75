"""Aggregate overlapping windows without replicating daily rows to each window.

With three-year lookback and forward windows, a day falls in about seventy windows. The timeline is therefore
split into *segments* at every month start and window boundary. Each segment is aggregated once into a tally (a
partial aggregate), and each window merges a slice of its branch's segment tallies. The boundaries depend only
on the configuration and are passed to tasks as literals.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import groupby, pairwise

from pyspark.sql import DataFrame

from rulescreen.functions.compounding import merge_tallies, tally
from rulescreen.functions.dates import month_end, month_starts, is_in_date_range
from rulescreen.functions.sql import (
    evaluate_once,
    typed_literal,
    aliased_exprs,
    collect_sorted_structs,
    struct_of,
    to_dense_array,
)
from rulescreen.operators.daily import partition_key, select_per_branch
from rulescreen.session import repartition_by_keys
from rulescreen.settings import WalkForwardConfig

_ONE_DAY = timedelta(1)
_MONTH_SEGMENTS_SCHEMA = "array<array<struct<segment int, first_day date, last_day date, whole_month boolean>>>"
_WINDOWS_SCHEMA = (
    "array<struct<walk_no int, anchor date, back_start date, forward_end date, "
    "back_from int, recent_from int, forward_from int, forward_until int>>"
)


def aggregate_windows(
    monthly_df: DataFrame, configs: Sequence[WalkForwardConfig], fields: Sequence[str]
) -> DataFrame:
    """Aggregate monthly rule rows into ``back`` and ``forward`` tallies per branch and anchor.

    Only anchors whose windows overlap the branch's timeline are included. Each row also has the window bounds,
    ``walk_no`` (the index into ``configs``) and ``recently_active`` (whether the branch has a row in the month
    before the anchor).
    """
    boundaries = _segment_boundaries(configs)
    window_fields = {
        **{
            name: f"w.{name}"
            for name in ("walk_no", "anchor", "back_start", "forward_end")
        },
        "recently_active": f"exists({_segment_slice_expr('w.recent_from', 'w.forward_from')}, t -> t IS NOT NULL)",
        "back": merge_tallies(
            _segment_slice_expr("w.back_from", "w.forward_from"), fields
        ),
        "forward_segments": _segment_slice_expr("w.forward_from", "w.forward_until"),
    }
    overlap_predicate = "w -> w.forward_until > first_segment AND w.back_from < first_segment + size(tallies)"
    windows_expr = f"filter({typed_literal(_window_segment_ranges(configs, boundaries), _WINDOWS_SCHEMA)}, {overlap_predicate})"
    # Merge forward tallies in a separate projection so that rows filtered out on `back` skip that work.
    return (
        _build_timelines(monthly_df, boundaries, fields)
        .selectExpr(
            "branch",
            f"inline(transform({windows_expr}, w -> {struct_of(window_fields)}))",
        )
        .select("*", *aliased_exprs(forward=merge_tallies("forward_segments", fields)))
        .drop("forward_segments")
    )


def _segment_boundaries(configs: Sequence[WalkForwardConfig]) -> list[date]:
    """Return the start date of every segment, followed by the exclusive end date of the last one."""
    start_date = min(config.span[0] for config in configs)
    end_date = max(config.span[1] for config in configs)
    window_bounds = {
        bound
        for config in configs
        for w in config.windows
        for bound in (w.back_start, w.forward_end + _ONE_DAY)
    }
    return sorted(
        window_bounds.union(
            day for day in month_starts(start_date, end_date) if day >= start_date
        )
    )


def _window_segment_ranges(
    configs: Sequence[WalkForwardConfig], boundaries: list[date]
) -> list[dict]:
    """Return each anchor's windows as half-open ranges of segment indices."""
    segment_index_by_date = {day: index for index, day in enumerate(boundaries)}
    return [
        {
            "walk_no": walk_no,
            **vars(windows),
            "back_from": segment_index_by_date[windows.back_start],
            "recent_from": segment_index_by_date[
                (windows.anchor - _ONE_DAY).replace(day=1)
            ],
            "forward_from": segment_index_by_date[windows.anchor],
            "forward_until": segment_index_by_date[windows.forward_end + _ONE_DAY],
        }
        for walk_no, config in enumerate(configs)
        for windows in config.windows
    ]


def _month_segments_expr(boundaries: list[date]) -> str:
    """Build a SQL expression for the array of segments in the month beginning at a row's ``month_start``."""
    segments = [
        {
            "segment": index,
            "first_day": start,
            "last_day": end - _ONE_DAY,
            "whole_month": start.day == 1 and end - _ONE_DAY == month_end(start),
        }
        for index, (start, end) in enumerate(pairwise(boundaries))
    ]
    segments_by_month = [
        list(group)
        for _, group in groupby(
            segments, lambda segment: segment["first_day"].replace(day=1)
        )
    ]
    month_index_expr = f"(year(month_start) - {boundaries[0].year}) * 12 + month(month_start) - {boundaries[0].month}"
    return f"get({typed_literal(segments_by_month, _MONTH_SEGMENTS_SCHEMA)}, {month_index_expr})"


def _build_timelines(
    monthly_df: DataFrame, boundaries: list[date], fields: Sequence[str]
) -> DataFrame:
    """Build a dense ``tallies`` array per branch, starting at its ``first_segment``, with nulls for empty segments."""
    monthly_df = monthly_df.where(
        is_in_date_range(
            "month_start", boundaries[0].replace(day=1), boundaries[-1] - _ONE_DAY
        )
    )
    partition_col = partition_key(monthly_df)
    segment_dates_expr = "filter(dates, d -> d BETWEEN first_day AND last_day)"
    segment_factors_expr = (
        "slice(factors, int(array_position(dates, piece_dates[0])), size(piece_dates))"
    )
    segments_df = (
        repartition_by_keys(monthly_df, partition_col)
        .selectExpr("*", f"inline({_month_segments_expr(boundaries)})")
        .select(
            "*",
            evaluate_once(piece_dates=f"if(whole_month, dates, {segment_dates_expr})"),
        )
        .where("size(piece_dates) > 0")
        .select(
            "*",
            *aliased_exprs(
                piece_factors=f"if(size(piece_dates) = size(dates), factors, {segment_factors_expr})"
            ),
        )
    )
    first_segment_expr = "segments[0].segment"
    return (
        select_per_branch(
            segments_df,
            segment="segment",
            tally=tally("piece_factors", fields, "piece_dates"),
        )
        .groupBy(*dict.fromkeys([partition_col, "branch"]))
        .agg(*aliased_exprs(segments=collect_sorted_structs("segment", "tally")))
        .select(
            "branch",
            *aliased_exprs(
                first_segment=first_segment_expr,
                tallies=to_dense_array(
                    "segments", "segment", "tally", first_segment_expr
                ),
            ),
        )
    )


def _segment_slice_expr(start: str, end: str) -> str:
    """Build a SQL expression that slices a timeline's ``tallies`` to the segment index range ``[start, end)``."""
    start = f"greatest({start}, first_segment)"
    return f"slice(tallies, {start} - first_segment + 1, greatest({end} - {start}, 0))"
