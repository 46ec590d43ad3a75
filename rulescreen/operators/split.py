"""Back/forward split of monthly cells: select winners on the back window and evaluate them on the forward window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.compounding import tally
from rulescreen.functions.metrics import ROLLUP_PROFILE
from rulescreen.functions.numeric import array_product, meets_minimum
from rulescreen.functions.sql import (
    evaluate_once,
    aliased_exprs,
    collect_sorted_structs,
    struct_of,
)
from rulescreen.operators.monthly import (
    fill_missing_cells,
    stored_months,
    latest_valid_cells,
)
from rulescreen.operators.ranking import top_branches
from rulescreen.session import materialize, repartition_by_keys
from rulescreen.settings import SIDES, SplitConfig

REPORT_METRICS = tuple(
    f"{side}_{metric}"
    for side in SIDES
    for metric in ("cagr", "days_in_market", "calmar", "gross_return_percent")
)
GROSS_FOOTERS = ("avg", "portion_of_year", "cagr")


def window_conditions(split: SplitConfig) -> dict[str, str]:
    """Return a SQL predicate per side that checks whether ``month_year`` is in its window."""
    return {
        side: f"month_year BETWEEN '{start}' AND '{end}'"
        for side, (start, end) in split.windows.items()
    }


def filter_to_windows(df: DataFrame, split: SplitConfig) -> DataFrame:
    """Keep the rows whose month is in either window."""
    return df.where(" OR ".join(window_conditions(split).values()))


def window_months(df: DataFrame, split: SplitConfig) -> dict[str, list[str]]:
    """Return the months present in ``df`` for each side's window."""
    months = stored_months(filter_to_windows(df, split))
    return {
        side: [month for month in months if start <= month <= end]
        for side, (start, end) in split.windows.items()
    }


def compute_side_metrics(
    cells: DataFrame,
    side_filters: Mapping[str, str],
    required_months: Mapping[str, str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each branch's cells for both sides in one pass.

    ``side_filters`` selects each side's cells, and ``required_months`` is the cell count that makes a side complete.
    Only branches with a complete back side are returned, with the ``REPORT_METRICS`` and the month-ordered array
    ``back_returns``. Forward metrics are null unless the forward side is complete.
    """
    aggs = {}
    for side in SIDES:
        aggs[f"{side}_returns"] = (
            collect_sorted_structs(
                "month_year", "gross_return", where=side_filters[side]
            )
            + ".gross_return"
        )
        aggs[f"{side}_share"] = (
            f"avg(days_in_market) FILTER (WHERE {side_filters[side]})"
        )
    return roll_up_sides(
        cells.groupBy("branch", *group_keys).agg(*aliased_exprs(**aggs)),
        required_months,
        group_keys,
    )


def roll_up_sides(
    df: DataFrame, required_months: Mapping[str, str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Build the ``compute_side_metrics`` result from each side's monthly ``_returns`` and mean ``_share`` of days."""
    rollups, metrics = {}, {}
    for side in SIDES:
        is_complete = f"size({side}_returns) > 0 AND size({side}_returns) = {required_months[side]}"
        rollups[side] = (
            f"if({is_complete}, {tally(f'{side}_returns', ROLLUP_PROFILE.fields)}, NULL)"
        )
        metrics |= ROLLUP_PROFILE.metrics(side, prefix=f"{side}_")
        metrics[f"{side}_days_in_market"] = f"if({side} IS NULL, NULL, {side}_share)"
    return (
        df.select("*", evaluate_once(**rollups))
        .where("back IS NOT NULL")
        .select(
            "branch",
            *group_keys,
            *aliased_exprs(**{name: metrics[name] for name in REPORT_METRICS}),
            "back_returns",
        )
    )


def split_metrics(cells: DataFrame, split: SplitConfig) -> DataFrame:
    """Run ``compute_side_metrics`` for one split. A complete side has every month that any branch has on that side."""
    required_months = {
        side: str(len(months)) for side, months in window_months(cells, split).items()
    }
    return compute_side_metrics(
        repartition_by_keys(filter_to_windows(cells, split), "branch"),
        window_conditions(split),
        required_months,
    )


def apply_screen(metrics: DataFrame, split: SplitConfig) -> DataFrame:
    """Keep the branches whose back window meets the split's minimum CAGR and share of days in the market."""
    return metrics.where(meets_minimum("back_cagr", split.min_cagr)).where(
        meets_minimum("back_days_in_market", split.min_days_in_market)
    )


def winners(
    metrics: DataFrame, split: SplitConfig, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the split's top screened branches by back CAGR, with their ``rank``."""
    return top_branches(
        apply_screen(metrics, split), "back_cagr", split.top_n, group_keys
    )


def cagr_report(metrics: DataFrame, split: SplitConfig) -> DataFrame:
    """Return the winners with their metrics on both sides, plus an ``avg`` row with each metric's mean."""
    ranked = materialize(
        winners(metrics, split).select("branch", "rank", *REPORT_METRICS)
    )
    means = {name: f"avg({name})" for name in REPORT_METRICS}
    return ranked.unionByName(
        ranked.agg(*aliased_exprs(branch="'avg'", rank="int(NULL)", **means))
    )


def survivorship_report(shards: DataFrame, split: SplitConfig) -> DataFrame:
    """Build the ``cagr_report`` with missing months filled as idle, so that new and delisted rules are included.

    Each winner also gets its missing month count per side and its ``strict_rank`` in the report without filling.
    """
    filled = materialize(filter_to_windows(fill_missing_cells(shards), split))
    missing_counts = {
        f"{side}_absent": f"int(count_if(absent AND {in_window}))"
        for side, in_window in window_conditions(split).items()
    }
    strict_ranks = winners(
        split_metrics(latest_valid_cells(shards), split), split
    ).select("branch", *aliased_exprs(strict_rank="rank"))
    annotations = (
        filled.groupBy("branch")
        .agg(*aliased_exprs(**missing_counts))
        .join(strict_ranks, "branch", "left")
    )
    report = cagr_report(split_metrics(filled, split), split)
    annotated = report.join(
        annotations.withColumnRenamed("branch", "noted"),
        F.expr("branch = noted AND rank > 0"),
        "left",
    )
    return annotated.select(
        "branch", "rank", "strict_rank", *missing_counts, *REPORT_METRICS
    )


def period_returns(cells: DataFrame, split: SplitConfig) -> DataFrame:
    """Compound each branch's returns per side, skipping gaps. The result is null if the last month is missing."""
    aggs, compounded = {}, {}
    for side, months in window_months(cells, split).items():
        aggs[side] = collect_sorted_structs(
            "month_year", "gross_return", where=window_conditions(split)[side]
        )
        product = array_product(f"{side}.gross_return")
        has_last_month = (
            f"array_contains({side}.month_year, '{months[-1]}')" if months else "false"
        )
        compounded[f"{side}_period_returns"] = f"if({has_last_month}, {product}, NULL)"
    branches = (
        repartition_by_keys(cells, "branch")
        .groupBy("branch")
        .agg(*aliased_exprs(**aggs))
    )
    return branches.select("branch", *aliased_exprs(**compounded))


def gross_report(cells: DataFrame, split: SplitConfig) -> DataFrame:
    """Return the top branches by compounded back return, without screening, plus three footer rows.

    ``avg`` is the winners' mean return in percent, ``portion_of_year`` is the time in years between the starts of
    a window's first and last months, and ``cagr`` is their ratio.
    """
    candidates = period_returns(filter_to_windows(cells, split), split).where(
        "back_period_returns IS NOT NULL"
    )
    columns = [f"{side}_period_returns" for side in SIDES]
    ranked = materialize(
        top_branches(candidates, columns[0], split.top_n).select(
            "branch", "rank", *columns
        )
    )
    footers = {
        label: {"branch": f"'{label}'", "rank": "int(NULL)"} for label in GROSS_FOOTERS
    }
    for column, (start, end) in zip(columns, split.day_spans.values()):
        year_fraction = f"{(end.replace(day=1) - start).days} / 365"
        footers["avg"][column] = column
        footers["portion_of_year"][column] = year_fraction
        footers["cagr"][column] = f"try_divide({column}, {year_fraction})"
    means = ranked.agg(
        *aliased_exprs(**{column: f"100 * (avg({column}) - 1)" for column in columns})
    )
    return ranked.unionByName(
        means.selectExpr(
            f"inline(array({', '.join(map(struct_of, footers.values()))}))"
        )
    )
